"""Quality rules over lines: a linear-chain CRF marks each line as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm import chain
from sitevec.llm.frames import table, with_python
from sitevec.llm.word_hashes import shingle_hashes, word_hashes

#: Texts with fewer words fail, as do texts in which repeated windows hold over a fifth of the words.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
#: A document stays if at least this share of its words, in bytes, lies in content lines.
CONTENT_SHARE = 0.5
#: Labelled documents of each kind that the CRF is fitted on, those with the smallest hash of their id.
TRAINING_DOCUMENTS = 600
#: Stretches of lines drawn from them, and their length.
STRETCHES, STRETCH = 1500, 16
#: How sure the model must be that a line is not of its text's kind, and how often labels are revised.
CLEAR, TURNS = 0.8, 2

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\r\x0b\f"
SYMBOL_BYTES = np.isin(np.arange(256), list(b"#*$%&|<>!=+_{}[]\\^~`@"))
UPPER_BYTES = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
DIGIT_BYTES = np.isin(np.arange(256), list(b"0123456789"))
_CLASSES = np.stack([SYMBOL_BYTES, UPPER_BYTES, DIGIT_BYTES], axis=1).astype(float)
LINE_FEATURES = 9


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words, given by their hashes, in a run of ``window`` words found twice or more, the first included."""
    runs = shingle_hashes(words, window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(runs, twice)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[: len(runs)] += again
    edges[window:] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def base_numbers(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a whole text."""
    words = word_hashes(text.encode())
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word: its description, and the bytes of its words."""
    rows, weights, seen = [], [], set()
    for line in text.split("\n"):
        data = line.encode()
        words = data.split()
        if not words:
            continue
        size = sum(map(len, words))
        symbol, upper, digit = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / size
        rows.append(
            (
                1.0,
                min(1.0, 3 * symbol),
                upper,
                digit,
                np.log1p(len(words)) / 5,
                size / len(words) / 10,
                1 - len(set(words)) / len(words),
                float(line in seen),
                float(data.rstrip()[-1:] in b".!?"),
            )
        )
        weights.append(size)
        seen.add(line)
    return np.array(rows).reshape(-1, LINE_FEATURES), np.array(weights, dtype=np.int64)


class LineModel(chain.Chain):
    """A chain whose label 1 marks content lines."""

    def content_share(self, text: str) -> float:
        """The share of a text's words, in bytes, that lies in content lines."""
        rows, weights = line_features(text)
        return float(weights[self.decode(rows) == 1].sum() / weights.sum()) if len(rows) else 0.0


#: Used where no labels can be learned from: symbols, capitals and repetition speak for boilerplate.
PLAIN = LineModel(
    np.array([[-2.0, 8, 4, 4, 0, 0, 4, 2, 0], [2.0, -8, -4, -4, 0, 0, -4, -2, 0]]) / 2,
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)


def fit_lines(texts: list[np.ndarray], good: list[bool]) -> LineModel:
    """Learn to label lines from the line features of texts that are labelled as a whole.

    The labels of the lines are hidden.  At first each line has the label of its text and is learned on its own.  Then a
    line that clearly looks like those of the other kind changes its label, and the chain is learned from the
    new labels, TURNS times.  So a good text can have boilerplate lines, and a bad one content.
    """
    kept = [i for i, rows in enumerate(texts) if len(rows)]
    kind = np.array([good[i] for i in kept], bool)
    if kind.all() or not kind.any():
        return PLAIN
    length = np.array([len(texts[i]) for i in kept])
    rows = np.zeros((len(kept), length.max(), LINE_FEATURES))
    for at, i in enumerate(kept):
        rows[at, : length[at]] = texts[i]
    here = np.arange(length.max()) < length[:, None]
    # both kinds and every text weigh the same
    weight = 1 / np.bincount(kind)[kind.astype(int)] / length
    lines, of = rows[here], np.repeat(np.arange(len(kept)), length)
    model = chain.fit(lines[:, None], kind[of, None].astype(float), np.ones((len(lines), 1), bool), weight[of])
    first, labels = np.diff(of, prepend=-1) != 0, np.zeros(here.shape)
    for _ in range(TURNS):
        chance = model.marginals(lines, first)
        labels[here] = np.where(kind[of], chance > 1 - CLEAR, chance > CLEAR)
        model = chain.fit(rows, labels, here, weight)
    return LineModel(model.emission, model.moves)


def learn(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the chain on stretches of lines of labelled documents; PLAIN if they lack one of the labels.

    The stretches are a sample of bounded size, whatever the length of the documents.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.avg(F.col("quality").cast("double")) >= 0.5).alias("good")
    )
    order = F.xxhash64("doc_id")
    some = [known.where(F.col("good") == kind).orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS) for kind in (True, False)]
    docs = with_python(docs)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                rows = line_features(text or "")[0]
                parts = [rows[i : i + STRETCH].ravel() for i in range(0, len(rows), STRETCH)]
                yield pd.DataFrame({"good": [good] * len(parts), "rows": parts})

    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id").select("text", "good")
    stretches = sample.mapInPandas(describe, "good boolean, rows array<double>").withColumn("draw", F.xxhash64("rows"))
    drawn = stretches.distinct().orderBy("draw", "rows").limit(STRETCHES).collect()
    return fit_lines([np.array(d["rows"], float).reshape(-1, LINE_FEATURES) for d in drawn], [d["good"] for d in drawn])


def line_rules(docs: DataFrame, model: LineModel) -> DataFrame:
    """Base numbers of every whole text, and whether the document stays.

    ``base_failed`` marks texts with under LEAST_WORDS words or too many repeated words; the others stay
    if the model finds enough of their text in content lines.  A null text counts as empty; rows
    with a repeated id keep a row each; other columns are not read.
    """
    docs = with_python(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            out = pd.DataFrame(
                [base_numbers(t) for t in texts],
                columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
                dtype="int64",
            )
            failed = (out.n_words < LEAST_WORDS) | (100 * out.n_repeat_words > REPEATED_PERCENT * out.n_words)
            share = [0.0 if bad else model.content_share(t) for t, bad in zip(texts, failed)]
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out.assign(
                base_failed=failed, kept=~failed & (np.array(share) >= CONTENT_SHARE), content_share=np.array(share, float)
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, content_share double",
    )


def document_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line rules over all stored documents, with a chain learned from the stored labels."""
    docs = table(spark, base_dir, "documents")
    return line_rules(docs, learn(docs, table(spark, base_dir, "labels")))
