"""Embedding texts with a caller-supplied model, batched on the executors.

A model is any picklable callable ``list[str] -> list[list[float]]``.  Texts
are sent in batches from ``mapInPandas``; texts left without a vector, because the
call failed or its reply was short, are retried one by one (up to ``max_attempts`` calls each), so one bad text
loses one row, and every row records its attempts and last error.

``HashedEmbedder`` is the built-in offline model: signed feature hashing of
space-separated tokens (Weinberger et al., 2009).  It is lexical, not
semantic, and stands in wherever no hosted model is reachable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitevec.session import ship_package

#: Width of the built-in model's vectors (the hosted model's width).
MODEL_DIMS = 1536
#: Model calls per text before it is recorded as failed.
MAX_ATTEMPTS = 3
#: Texts per model call.
BATCH_SIZE = 64


class HashedEmbedder:
    """Signed feature hashing: token md5 -> dimension (first 8 hex digits mod dims) and sign."""

    def __init__(self, dims: int = MODEL_DIMS) -> None:
        self.dims = dims

    def __call__(self, texts: list[str]) -> list[list[float]]:
        out = []
        for text in texts:
            vec = np.zeros(self.dims)
            for token in text.split(" "):
                digest = hashlib.md5(token.encode("utf-8")).hexdigest()
                vec[int(digest[:8], 16) % self.dims] += 1.0 if digest[8] < "8" else -1.0
            out.append(vec.tolist())
        return out


def _answers(model: Callable[[list[str]], list[list[float]]], texts: list[str]) -> tuple[list, str | None]:
    """One vector or None per text, and why any is missing; a reply of the wrong length counts as failed."""
    if not texts:
        return [], None
    try:
        got = [None if v is None or len(v) == 0 else list(v) for v in model(texts)]
    except Exception as exc:
        return [None] * len(texts), str(exc)
    if len(got) != len(texts):
        return [None] * len(texts), f"{len(got)} vectors for {len(texts)} texts"
    return got, "no vector for a text"


def embed_batch(
    texts: list[str | None], model: Callable[[list[str]], list[list[float]]], max_attempts: int = MAX_ATTEMPTS
) -> list[tuple[list[float] | None, int, str | None]]:
    """Vector, attempts and error of each text: one call for all, then one by one for those left without a vector."""
    vectors: list = [None] * len(texts)
    attempts = [0] * len(texts)
    errors: list = [None] * len(texts)
    todo = [i for i, t in enumerate(texts) if t is not None]
    got, error = _answers(model, [texts[i] for i in todo])
    for i, vector in zip(todo, got):
        vectors[i], attempts[i] = vector, 1
        while vectors[i] is None and attempts[i] < max_attempts:
            (vectors[i],), error = _answers(model, [texts[i]])
            attempts[i] += 1
        errors[i] = error if vectors[i] is None else None
    return list(zip(vectors, attempts, errors))


def embed(
    df: DataFrame,
    text_col: str,
    model: Callable[[list[str]], list[list[float]]] | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Adds ``embedding array<double>``, ``attempts int``, ``status`` ('ok' / 'embed_failed') and ``error``."""
    model = model or HashedEmbedder()
    ship_package(df.sparkSession)
    out_schema = (
        T.StructType(list(df.schema.fields))
        .add("embedding", T.ArrayType(T.DoubleType()))
        .add("attempts", T.IntegerType())
        .add("status", T.StringType())
        .add("error", T.StringType())
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size].copy()
                vectors, attempts, errors = zip(*embed_batch(part[text_col].tolist(), model, max_attempts))
                part["embedding"] = list(vectors)
                part["attempts"] = attempts
                part["status"] = ["ok" if v else "embed_failed" for v in vectors]
                part["error"] = errors
                yield part

    return df.mapInPandas(run, out_schema)
