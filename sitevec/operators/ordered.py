"""Previous rows and row numbers in a given order, without sending a key or the table to one task.

A window partitioned by key sorts all rows of a key in one task, and a window without partitions sorts
the whole table there.  Instead the table is range-partitioned on the order once and written to the
checkpoint folder, so every later step sees the same slices.  Each slice is handled on its own; what it
needs from the slices before it is one row per slice, small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitevec.session import shared_dir


def _slices(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned on ``order``, with the slice of each row in ``_slice``, computed once."""
    spark = df.sparkSession
    shared_dir(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)
    return df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    The first row of each key gets nulls.  ``order`` must break every tie.
    """
    sliced = _slices(df, [key, *order])
    row = F.struct(key, *carry)
    lasts = sliced.groupBy("_slice").agg(F.max_by(row, F.struct(key, *order)).alias("_last"))
    before = lasts.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_before"))
    here = F.lag(row).over(Window.partitionBy("_slice").orderBy(key, *order))
    found = sliced.withColumn("_previous", here).join(F.broadcast(before), "_slice")
    previous = F.coalesce("_previous", "_before")
    return found.select(
        *df.columns, *[F.when(previous[key] == F.col(key), previous[c]).alias(prefix + c) for c in carry]
    )


def row_number(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Adds ``name``: 1, 2, ... over the whole table in ``order`` (which must break every tie)."""
    sliced = _slices(df, order)
    ahead = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("_slice").agg(F.count("*").alias("_n"))
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    numbered = sliced.withColumn("_local", local).join(F.broadcast(offsets), "_slice")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
