"""Document quality classifier: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm.frames import crc32_of, table, with_python

#: A document is accepted from this score on.
ACCEPT = 0.7
#: One row in HELD_OUT_OF, by the CRC-32 of its id, is never learned from.
HELD_OUT_OF, HELD_OUT = 4, 2
#: Rows with this remainder calibrate the scores; the others fit the regression.
CALIBRATES = 3
FEATURES = 192
RIDGE = 1e-3
#: Partial sums that the driver adds up, each FEATURES squared numbers.
PARTIAL_SUMS = 24
#: Distinct scores that calibration tells apart.
SCORE_STEPS = 1000

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")) | (_BYTES >= 128),
        np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        np.isin(_BYTES, list(b"0123456789")),
        np.isin(_BYTES, list(b".,;:'\"?-")),
        np.isin(_BYTES, list(b"!#*$%&|<>@=+_{}[]()/\\^~`")),
        np.isin(_BYTES, list(b"\n")),
    ],
    axis=1,
).astype(float)
STATISTICS = _CLASSES.shape[1] + 5


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text: shares of character classes, word lengths, repetition, size."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(STATISTICS)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=len(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    distinct = len(set(words)) / len(words) ** 0.9
    return np.concatenate(
        (np.sqrt(shares), [lengths.mean() / 10, lengths.std() / 10, again, distinct, np.log1p(len(words)) / 10])
    )


@dataclass
class QualityModel:
    """A fitted classifier; small enough to travel with every task."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return lift((stats - self.center) / self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability, from 0 to 1, that a document is good."""
        return np.interp(self.raw(stats), self.knots, self.levels)


def lift(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, for a Gaussian kernel; the last is constant."""
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(STATISTICS, FEATURES - 1)) / np.sqrt(STATISTICS)
    shifts = rng.uniform(0, 2 * np.pi, FEATURES - 1)
    waves = np.cos(stats @ directions + shifts) * np.sqrt(2 / (FEATURES - 1))
    return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, STATISTICS))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from all labelled documents outside the held-out quarter; None if there are none.

    ``labels`` has doc_id and quality (1 good, 0 bad); a null quality or id teaches nothing, and an id
    with several labels counts by their mean.
    """
    docs = with_python(docs)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(t) for t in batch["text"]]})

    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    known = known.withColumn("part", crc32_of("doc_id") % HELD_OUT_OF).where(F.col("part") != HELD_OUT)
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.select("doc_id", "text").mapInPandas(describe, f"doc_id {kind}, stats array<double>")
    rows = described.join(known, "doc_id").select("stats", "label", "part").repartition(PARTIAL_SUMS).persist()
    size = STATISTICS
    moments = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(size)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(size)],
    ).first()
    if not moments["n"]:
        rows.unpersist()
        return None
    center = np.array([moments[f"m{i}"] for i in range(size)])
    scale = np.array([moments[f"s{i}"] for i in range(size)]) + 1e-3

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, right = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES)
        for batch in batches:
            z = lift((_stack(batch["stats"]) - center) / scale)
            gram += z.T @ z
            right += z.T @ batch["label"].to_numpy(float)
        yield pd.DataFrame({"gram": [gram.ravel()], "right": [right]})

    several = rows.select("part").distinct().count() > 1
    fitted = rows.where(F.col("part") != CALIBRATES) if several else rows
    partial = fitted.mapInPandas(sums, "gram array<double>, right array<double>").collect()
    gram = np.sum([np.array(p["gram"]) for p in partial], axis=0).reshape(FEATURES, FEATURES)
    right = np.sum([np.array(p["right"]) for p in partial], axis=0)
    weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(FEATURES) / FEATURES, right)
    model = QualityModel(center, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = np.round(model.raw(_stack(batch["stats"])).clip(-1, 2) * SCORE_STEPS)
            yield pd.DataFrame({"step": step.astype(int), "label": batch["label"]})

    check = rows.where(F.col("part") == CALIBRATES) if several else rows
    steps = (
        check.mapInPandas(rate, "step long, label double")
        .groupBy("step")
        .agg(F.avg("label").alias("label"), F.count("*").alias("n"))
        .orderBy("step")
        .collect()
    )
    rows.unpersist()
    if steps:
        weight = np.array([s["n"] for s in steps], float)
        model.knots = np.array([s["step"] for s in steps]) / SCORE_STEPS
        model.levels = isotonic(np.array([s["label"] for s in steps], float), weight).clip(0, 1)
    return model


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` packed as ``row``, with its score; without a model every score is ACCEPT."""
    packed = with_python(docs).select(F.struct("*").alias("row"), F.col("text").alias("text"))

    @F.pandas_udf("double")
    def rated(text: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(text), ACCEPT))
        return pd.Series(model.score(np.stack([statistics(t) for t in text])) if len(text) else [], dtype=float)

    return packed.select("row", rated("text").alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from its text alone.

    A null text scores like an empty one, repeated rows score alike, and other columns are not read.
    Without usable labels all documents score ACCEPT.  Returns doc_id, held_out (the row's label was
    not learned from), score (0 to 1) and predicted (1 if the score is ACCEPT or more).
    """
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select(
        "row.doc_id",
        F.coalesce(crc32_of("row.doc_id") % HELD_OUT_OF == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    return score(docs, fit(docs, labels)).where(F.col("score") >= ACCEPT).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all stored documents."""
    return quality_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
