"""Toxic passages: a linear-chain CRF over words, learned from texts that are labelled as a whole."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm import chain
from sitevec.llm.frames import crc32_of, table, with_python
from sitevec.llm.word_hashes import ODD, mixed, placed_word_hashes, shingle_hashes
from sitevec.operators.stage_tables import saved

#: A document is called toxic from this score on.
TOXIC = 0.5
#: One row in HELD_OUT_OF, by the CRC-32 of its id, is never learned from.
HELD_OUT_OF, HELD_OUT = 5, 0
#: Labelled texts of each kind that the model is fitted on, those with the smallest hash of their id.
TRAINING_TEXTS = {True: 4000, False: 8000}
#: Word beginnings that the model remembers, the most telling ones, and their lengths in bytes.
STEMS, STEM_SIZES = 50_000, (4, 5, 6, 8)
#: Deviations by which a rare stem's evidence is lowered, and the evidence that labels a word in training.
CAUTION, LABELS = 2.0, 1.0
#: Stretches of words that the chain is fitted on, and their length.
STRETCHES, STRETCH = 6000, 32
#: Bytes of text scored at once.
RUN = 1 << 20

_BETWEEN = ~np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789") + list(range(128, 256)))


def lowered(text: str) -> bytes:
    """A text in small letters, with as many characters as before."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(small if len(small := c.lower()) == 1 else c for c in text)
    return low.encode()


@dataclass
class Words:
    """The words of several texts: hashes of their stems, their places, and the text they are in."""

    texts: list[bytes]
    stems: np.ndarray = field(init=False)
    start: np.ndarray = field(init=False)
    end: np.ndarray = field(init=False)
    text: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)

    def __post_init__(self):
        joined = b"\n".join(self.texts)
        whole, self.start, self.end = placed_word_hashes(joined, _BETWEEN)
        data = np.frombuffer(joined + bytes(max(STEM_SIZES)), np.uint8)
        self.stems = np.zeros((len(whole), len(STEM_SIZES) + 1), np.uint64)
        self.stems[:, -1] = whole
        total, size = np.zeros(len(whole), np.uint64), self.end - self.start
        for k in range(max(STEM_SIZES)):
            total = total * np.uint64(ODD) + data[self.start + k]
            if k + 1 in STEM_SIZES:
                self.stems[:, STEM_SIZES.index(k + 1)] = mixed(total + np.uint64(k + 1)) * (size > k)
        self.offsets = np.cumsum([0] + [len(t) + 1 for t in self.texts])
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.first = np.diff(self.text, prepend=-1) != 0


def in_runs(texts: list[bytes]) -> Iterator[Words]:
    """Texts in groups of about RUN bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > RUN:
            yield Words(run)
            run, size = [], 0
    if run:
        yield Words(run)


@dataclass
class ToxicityModel:
    """Stems with the labelled texts that hold them, the chain over words, and the weights of a text's words."""

    stems: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    texts: tuple[int, int]
    chain: chain.Chain | None = None
    weights: np.ndarray | None = None

    def __post_init__(self):
        self.known = np.zeros(1 << 20, bool)
        self.known[self.stems >> np.uint64(44)] = True

    def evidence(self, words: Words, own: np.ndarray | None = None) -> np.ndarray:
        """How strongly the most telling stem of each word speaks for toxic texts; 0 for most words.

        ``own`` tells for each text of the training set whether it is toxic, to leave it out of the counts.
        """
        best = np.zeros(len(words.start))
        for stem in words.stems.T:
            at = np.flatnonzero(self.known[stem >> np.uint64(44)])
            place = np.searchsorted(self.stems, stem[at]).clip(max=len(self.stems) - 1)
            found = self.stems[place] == stem[at]
            at, place = at[found], place[found]
            toxic, clean = self.toxic[place], self.clean[place]
            if own is not None:
                toxic, clean = toxic - own[words.text[at]], clean - ~own[words.text[at]]
            best[at] = np.maximum(best[at], strength(toxic, clean, *self.texts))
        return best

    def marginals(self, words: Words, own: np.ndarray | None = None) -> np.ndarray:
        """The probability that each word belongs to a toxic span."""
        return self.chain.marginals(features(self.evidence(words, own), words.first), words.first)

    def score(self, facts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(facts @ self.weights).clip(-50, 50)))


def strength(toxic, clean, toxic_texts: int, clean_texts: int):
    """A cautious log ratio of how often a stem is in toxic and in clean texts; 0 if it doesn't favour toxic ones."""
    ratio = np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    return np.maximum(0.0, ratio - CAUTION * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


def features(evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature rows of words: constant, evidence, whether there is any, and that of the neighbours in the text."""
    left = np.where(first, 0, np.roll(evidence, 1))
    right = np.where(np.append(first[1:], True), 0, np.roll(evidence, -1))
    return np.column_stack((np.ones(len(evidence)), evidence, evidence > LABELS, np.maximum(left, right)))


def text_facts(chance: np.ndarray, words: Words) -> np.ndarray:
    """For each text: constant, its expected toxic words, their share of all words, and the surest one."""
    n = len(words.texts)
    expected = np.bincount(words.text, chance, n)
    surest = np.zeros(n)
    if len(chance):
        surest[words.text[words.first]] = np.maximum.reduceat(chance, np.flatnonzero(words.first))
    share = np.sqrt(expected / np.maximum(np.bincount(words.text, minlength=n), 1))
    return np.column_stack((np.ones(n), np.log1p(expected), share, surest))


def spans(chance: np.ndarray, words: Words) -> list[list[dict]]:
    """For each text the characters from which and up to which it is toxic."""
    out: list[list[dict]] = [[] for _ in words.texts]
    inside = chance >= 0.5
    begins = np.flatnonzero(inside & (words.first | ~np.roll(inside, 1)))
    ends = np.flatnonzero(inside & np.append(words.first[1:] | ~inside[1:], True)) if len(inside) else begins
    for text in np.unique(words.text[begins]):
        data = np.frombuffer(words.texts[text], np.uint8)
        place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        here = words.text[begins] == text
        at = words.offsets[text]
        out[text] = [
            {"start": int(place[a - at]), "end": int(place[b - at])}
            for a, b in zip(words.start[begins[here]], words.end[ends[here]])
        ]
    return out


def _fit_weights(facts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly shrunk."""
    weights = np.zeros(facts.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-(facts @ weights).clip(-30, 30)))
        slope = facts.T @ (weight * (label - chance)) - 0.1 * weights
        curve = (facts * (weight * chance * (1 - chance))[:, None]).T @ facts + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _training_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[bool, int]]:
    """A bounded sample of labelled texts (text, toxic), one of each group of copies, and the labelled rows of each kind."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.avg(F.col("toxic").cast("double")) >= 0.5).alias("toxic")
    )
    known = known.where(crc32_of("doc_id") % HELD_OUT_OF != HELD_OUT)
    rows = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(n) for kind, n in TRAINING_TEXTS.items()]

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [shingle_hashes(placed_word_hashes(lowered(t), _BETWEEN)[0]) for t in batch["text"]]
            keys = [int(r.min().view(np.int64)) if len(r) else hash(t) for r, t in zip(runs, batch["text"])]
            yield batch.assign(sketch=keys)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic")
    sample = sample.mapInPandas(sketch, "text string, toxic boolean, sketch long")
    one = sample.groupBy("sketch", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    return saved(one.select("text", "toxic")), rows


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit the model on labelled documents outside the held-out fifth; None without labels of both kinds.

    ``labels`` has doc_id and toxic (1 toxic, 0 clean); a null in either teaches nothing, and an id with
    several labels counts by their mean.  Words get their training labels from their stems: in toxic texts those
    that are rare in clean texts are toxic, and in clean texts none is.
    """
    sample, rows = _training_texts(with_python(docs), labels)
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, texts in batch.groupby("toxic")["text"]:
                for words in in_runs([lowered(t) for t in texts]):
                    pairs = np.unique(np.column_stack((np.repeat(words.text, words.stems.shape[1]), words.stems.ravel().view(np.int64))), axis=0)
                    stem, n = np.unique(pairs[:, 1], return_counts=True)
                    yield pd.DataFrame({"stem": stem, "toxic": n * bool(kind), "clean": n * (not kind)})

    toxic_texts, clean_texts = sizes[True], sizes[False]
    ratio = F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("clean") + 0.5) / (clean_texts + 1))
    doubt = CAUTION * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    stems = (
        sample.mapInPandas(count, "stem long, toxic long, clean long")
        .where("stem <> 0")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 1")
        .withColumn("strength", ratio - doubt)
        .where("strength > 0")
        .orderBy(F.desc("strength"), "stem")
        .limit(STEMS)
        .collect()
    )
    if not stems:
        return None
    keys = np.array([s["stem"] for s in stems], np.int64).view(np.uint64)
    order = np.argsort(keys)
    counts = np.array([(s["toxic"], s["clean"]) for s in stems])[order]
    model = ToxicityModel(keys[order], counts[:, 0], counts[:, 1], (toxic_texts, clean_texts))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["toxic"].to_numpy(bool)
            at = 0
            for words in in_runs([lowered(t) for t in batch["text"]]):
                toxic = own[at : at + len(words.texts)]
                at += len(words.texts)
                evidence = model.evidence(words, toxic)
                begins = np.flatnonzero(words.first)
                place = np.arange(len(evidence)) - np.repeat(begins, np.diff(np.append(begins, len(evidence))))
                cuts = np.flatnonzero(place % STRETCH == 0)
                parts = np.split(evidence, cuts[1:]) if len(cuts) else []
                hashes = mixed(words.stems[cuts, -1] + cuts.astype(np.uint64)).view(np.int64)
                yield pd.DataFrame({"toxic": toxic[words.text[cuts]], "draw": hashes, "evidence": parts})

    parts = sample.mapInPandas(stretches, "toxic boolean, draw long, evidence array<double>").orderBy("draw", "evidence")
    parts = parts.limit(STRETCHES).collect()
    rows_of = np.zeros((len(parts), STRETCH, features(np.zeros(1), np.ones(1, bool)).shape[1]))
    here, word_labels = np.zeros((len(parts), STRETCH), bool), np.zeros((len(parts), STRETCH))
    for i, part in enumerate(parts):
        evidence = np.array(part["evidence"], float)
        size = len(evidence)
        rows_of[i, :size] = features(evidence, np.arange(size) == 0)
        here[i, :size] = True
        word_labels[i, :size] = (evidence > LABELS) & part["toxic"]
    model.chain = chain.fit(rows_of, word_labels, here, np.ones(len(parts)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, at = batch["toxic"].to_numpy(bool), 0
            for words in in_runs([lowered(t) for t in batch["text"]]):
                toxic = own[at : at + len(words.texts)]
                at += len(words.texts)
                yield pd.DataFrame({"toxic": toxic, "facts": list(text_facts(model.marginals(words, toxic), words))})

    texts = sample.mapInPandas(describe, "toxic boolean, facts array<double>").collect()
    label = np.array([t["toxic"] for t in texts], bool)
    weight = np.where(label, rows[True] / toxic_texts, rows[False] / clean_texts)
    model.weights = _fit_weights(np.array([t["facts"] for t in texts]), label, weight * len(texts) / sum(rows.values()))
    return model


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's toxicity from its whole text, with the toxic spans.

    A null text counts as empty, repeated rows score alike, and other columns are not read.  Without labels
    to learn from, all documents score 0.  Returns doc_id, held_out (the row's label was not learned from), score
    (0 to 1), predicted (1 if the score is TOXIC or more) and spans (start and end in characters).
    """
    model = learn(docs, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"].array, "score": 0.0})
            out["spans"] = [[] for _ in range(len(out))]
            score, found = [], []
            if model is not None:
                for words in in_runs([lowered(t or "") for t in batch["text"]]):
                    chance = model.marginals(words)
                    score.append(model.score(text_facts(chance, words)))
                    found += spans(chance, words)
                out = out.assign(score=np.concatenate(score or [np.zeros(0)]), spans=found)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = with_python(docs).select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, score double, spans array<struct<start: int, end: int>>"
    )
    return scored.select(
        "doc_id",
        F.coalesce(crc32_of("doc_id") % HELD_OUT_OF == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "spans",
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all stored documents."""
    return toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
