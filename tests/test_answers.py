"""Paid answers are kept as they come, and no question is asked again after a stop."""

import os
import uuid

import pytest

from sitevec.operators.answers import ask_once


class Stopped(BaseException):
    """Ends the run, unlike a failed call."""


def _service(calls, stop_after=None):
    """A made-up service that notes what it is asked; it has no answer to 'none'."""

    def ask(questions):
        if stop_after is not None and len(os.listdir(calls)) >= stop_after:
            raise Stopped
        with open(f"{calls}/{uuid.uuid4().hex}", "w") as note:
            note.write("\n".join(questions))
        return [(None, 3, "unknown") if q == "none" else (q.upper(), 1, None) for q in questions]

    return ask


def _asked(calls):
    return sorted(q for name in os.listdir(calls) for q in open(f"{calls}/{name}").read().split("\n"))


def test_a_stopped_run_pays_for_nothing_twice(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    words = [f"q{k}" for k in range(20)]
    questions = spark.createDataFrame([(w, w) for w in words + words[:5]], "key string, question string")
    with pytest.raises(Exception, match="Stopped"):
        ask_once(questions, f"{scratch}/store", _service(calls, stop_after=2), "string", per_call=3, tasks=1)
    assert len(_asked(calls)) == 6
    answers = ask_once(questions, f"{scratch}/store", _service(calls), "string", per_call=3)
    assert sorted(tuple(r) for r in answers.collect()) == sorted((w, w.upper(), 1, None) for w in words)
    assert _asked(calls) == sorted(words)


def test_questions_without_an_answer_are_asked_again(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    questions = spark.createDataFrame([("a", "a"), ("n", "none")], "key string, question string")
    for _ in range(2):
        answers = ask_once(questions, f"{scratch}/store", _service(calls), "string", per_call=1)
        assert sorted(tuple(r) for r in answers.collect()) == [("a", "A", 1, None), ("n", None, 3, "unknown")]
    assert _asked(calls) == ["a", "none", "none"]
    assert ask_once(questions.limit(0), f"{scratch}/store", _service(calls), "string", per_call=1).count() == 0


def test_more_questions_make_more_tasks_not_longer_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr("sitevec.operators.answers.QUESTIONS", 10)
    questions = spark.range(400).selectExpr("cast(id as string) key", "cast(id as string) question")
    ask = lambda texts: [(t, 1, None) for t in texts]
    assert ask_once(questions, f"{scratch}/store", ask, "string", per_call=50).count() == 400
    (run,) = os.listdir(f"{scratch}/store/answers")
    assert len(os.listdir(f"{scratch}/store/answers/{run}")) > 30
