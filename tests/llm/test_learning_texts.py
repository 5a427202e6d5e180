"""Collocations, fill-in-the-middle texts, toxic spans and the chain behind them, on small made-up texts."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sitevec.llm import collocations as phrases
from sitevec.llm import word_hashes
from sitevec.llm.chain import Chain
from sitevec.llm.fill_in_middle import TextCuts, original_text, training_texts
from sitevec.llm.mixing import multiplier
from sitevec.llm.toxicity import toxicity
from tests.llm.helpers import documents, odd_rows, prose, row


def plain_collocations(rows, least, reported):
    """The same report from counts of all phrases in plain dictionaries."""
    n, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {
            p[i : i + size]
            for p, a in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if a >= frequent[p[i : i + size]]
        }
        scored = []
        for p in frequent.keys() - inside:
            cuts = [(1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = [rng.choice(["a", "b", "New", "york", "é", "x y"]) for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\r\n"]) for w in words)
        rows.append(row(i, text)[:3] + (rng.choice(["en", "en", "de", None]),) + row(i, text)[4:])
    rows += [*odd_rows(), row(400, "word " * 3000)]
    docs = documents(spark, rows).repartition(7)
    for least, reported in ((8, 2000), (40, 5)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, least, reported).collect())
        assert got == plain_collocations([(r[1], r[3]) for r in rows], least, reported)
    assert phrases.collocations(documents(spark, [])).count() == 0


def test_a_shard_reports_all_phrases_at_its_support():
    text = b"A b a b c a b. a b"
    hashes, counts = phrases.Words.joined([phrases.Words([text]), phrases.Words([b"b"])]).frequent(3)
    assert sorted(counts.tolist()) == [4, 4, 5]


def test_only_phrases_of_frequent_parts_are_counted(spark):
    # Made-up texts of rare words around one frequent phrase; each part of them is a tiny share of the whole.
    rows = [row(i, f"rare{i} other{i} new york odd{i}") for i in range(400)]
    docs = documents(spark, rows).repartition(40)
    known = phrases.frequent_hashes(docs, phrases.word_totals(docs), 100)
    assert np.unpackbits(known).sum() == 3


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\S+\s*")])
def test_cuts_lie_between_units(unit, pattern):
    rng = random.Random(2)
    for size in (0, 1, 7, 5000):
        text = "".join(rng.choice("ab ç\n€😀") for _ in range(size)).strip()
        starts = [m.start() for m in re.finditer(pattern, text)]
        cuts = TextCuts(text, unit)
        assert cuts.units == len(starts)
        for k in range(0, len(starts) + 1, max(1, len(starts) // 50)):
            at, characters = cuts.after(k)
            assert characters == [*starts, len(text)][k] and cuts.data[:at].decode() == text[:characters]


def test_training_texts_follow_their_draws_and_can_be_undone(spark):
    rng = random.Random(3)
    rows = [row(i, "".join(rng.choice("ab <SPM>é\n😀") for _ in range(rng.randint(0, 3000)))) for i in range(400)]
    rows += [row(500, "holds <S> itself"), *odd_rows()]
    got = training_texts(documents(spark, rows)).withColumn("again", original_text()).collect()
    assert sorted((str(r.doc_id), r.again) for r in got) == sorted((str(r[0]), r[1] or "") for r in rows)
    forms = Counter(r.form for r in got)
    assert forms["psm"] > 2 * forms["spm"] > 0 and forms["plain"]
    texts = {r[0]: r[1] for r in rows[:401]}
    for r in (r for r in got if r.doc_id is not None and r.doc_id <= 500):
        text, digest = texts[r.doc_id], hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = ("plain", None, None, text)
        elif h4 % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), *want)
    assert training_texts(documents(spark, [])).count() == 0


def test_chain_marginals_and_best_labels_equal_those_over_all_sequences():
    rng = np.random.default_rng(4)
    chain = Chain(rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
    sizes = [1, 2, 9, 4] * 40
    rows = 3 * rng.normal(size=(sum(sizes), 3))
    first, at, want = np.zeros(len(rows), bool), 0, []
    for n in sizes:
        first[at] = True
        scores = rows[at : at + n] @ chain.emission.T
        labels = np.array(list(itertools.product((0, 1), repeat=n)))
        total = scores[np.arange(n), labels].sum(axis=1) + chain.moves[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        chance = np.exp(total - total.max())
        want.append(chance @ labels / chance.sum())
        assert (chain.decode(rows[at : at + n]) == labels[total.argmax()]).all()
        at += n
    assert np.allclose(chain.marginals(rows, first), np.concatenate(want))


def test_toxic_texts_and_spans(spark):
    """Made-up insults, also as the beginning of longer words, in texts that are labelled as a whole."""
    rng = random.Random(5)
    insults = ["grobzik", "Zlurp", "vexnar"]
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, rng.randint(5, 120)).split()
        toxic = i % 6 == 0
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(insults) + rng.choice(["", "ka", "lodu", "!"]))
        rows.append(row(i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [*odd_rows(), row(9100, "Ünï zlurp, vexnar ende")]
    docs = documents(spark, rows)
    known = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity(docs, known).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert {r.doc_id for r in held} == {i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == (r.doc_id % 6 == 0) for r in held]) > 0.98
    assert not any(r.predicted for r in got if r.doc_id is None or 9001 <= r.doc_id < 9100)
    [last] = [r for r in got if r.doc_id == 9100]
    assert last.predicted and [(s.start, s.end) for s in last.spans] == [(4, 17)]
    assert {r.score for r in toxicity(docs, known.limit(0)).collect()} == {0.0}
    assert toxicity(documents(spark, []), known).count() == 0


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    rng = random.Random(6)
    text = prose(rng, 4000).encode() + b" " + b"long" * 5000 + b" end"
    whole = word_hashes.placed_word_hashes(text)
    monkeypatch.setattr(word_hashes, "STRETCH", 1000)
    assert all((a == b).all() for a, b in zip(whole, word_hashes.placed_word_hashes(text)))


def test_block_permutation_stays_within_63_bits():
    for blocks in (1, 2, 1 << 20, (1 << 32) + 15, 1 << 40, (1 << 50) - 27):
        for seed in range(5):
            factor = multiplier(blocks, seed)
            assert (blocks - 1) * factor + blocks < 1 << 63 and np.gcd(factor, blocks) == 1


def test_counts_of_candidates_do_not_grow_with_the_parts_of_the_input(spark):
    docs = documents(spark, [row(i, "a phrase in every part of the input") for i in range(640)]).repartition(64)
    totals, cores = phrases.word_totals(docs), spark.sparkContext.defaultParallelism
    counts = phrases.candidate_counts(docs, totals, phrases.frequent_hashes(docs, totals, 100))
    whole = counts.where("phrase = 'a phrase in every part'").collect()
    assert sum(r.f for r in whole) == 640 and len(whole) <= cores
