"""A filter of fixed size that knows a set of 64-bit hashes of any size, to leave out most others early."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** BITS bits, filled in so many parts.  It passes every known hash, and others by chance.
BITS, PARTS = 26, 256


def build(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter for the values of a long column; eight megabytes however many there are."""
    size = (1 << BITS) // PARTS

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, np.uint8)
        bits[part["bit"].to_numpy() % size] = 1
        return pd.DataFrame({"part": [part["part"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bit = F.shiftrightunsigned(column, 64 - BITS)
    parts = hashes.select(bit.alias("bit")).distinct().withColumn("part", F.expr(f"cast(bit div {size} as int)"))
    known = np.zeros((PARTS, size // 8), np.uint8)
    for row in parts.groupBy("part").applyInPandas(fill, "part int, bits binary").collect():
        known[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return known.ravel()


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the set."""
    bit = hashes >> np.uint64(64 - BITS)
    return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
