"""Helpers shared by the training-data operators: reading tables, checkpoints, arithmetic on strings."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.session import ship_package

#: Rows that a Python worker holds at once; whole texts are long.
BATCH_ROWS = 1000
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_python(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable on the executors' Python workers.

    From then on the session hands rows to Python in batches of BATCH_ROWS.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def parts(rows: int, rows_per_part: int, least: int = 1) -> int:
    """How many parts of about ``rows_per_part`` rows hold ``rows`` rows."""
    return max(least, math.ceil(rows / rows_per_part))


def small_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """A DataFrame from a few plan values held by the driver, parsed by the JVM."""
    text = json.dumps(list(rows))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def crc32_of(column: str | Column) -> Column:
    """Unsigned CRC-32 of the value's text in UTF-8."""
    col = F.col(column) if isinstance(column, str) else column
    return F.crc32(col.cast("string").cast("binary"))
