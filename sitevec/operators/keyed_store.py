"""Keyed stores: pick the latest row per key and replace whole rows by key.

Parquet has no MERGE, so an upsert is expressed as "the batch's winning row
per key, plus every stored row whose key the batch does not touch".  The
winning row is found with a grouped max_by, which combines map-side, so a key
that many updates share never gathers them in one task; the stored table
(one row per key) meets the winners in an anti join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (all columns kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def upsert(store: DataFrame, batch: DataFrame, key: str, flag: str = "from_batch") -> DataFrame:
    """The store after replacing whole rows by key with the batch's rows.

    ``batch`` must already hold at most one row per key (see latest_by_key)
    and the store's columns.  Adds ``flag``: true for rows taken from the batch.
    Nothing is deleted, and applying the same batch twice equals applying it once.
    """
    cols = store.columns
    kept = store.join(batch.select(key), key, "left_anti").withColumn(flag, F.lit(False))
    fresh = batch.select(*cols).withColumn(flag, F.lit(True))
    return fresh.unionByName(kept)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N``, replacing an earlier attempt.

    A replayed batch rewrites the same folder, so replays change nothing.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark, root: str, schema) -> DataFrame:
    """All batches written under ``root`` (with their ``batch_id``), or no rows yet."""
    full = T.StructType(list(schema.fields)).add("batch_id", T.IntegerType())
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def versioned_current(base: DataFrame, updates: DataFrame, key: str, order: list[str], flag: str) -> DataFrame:
    """The store as of now: stored rows plus versioned updates, the highest version per key.

    Stored rows rank below every update; ``flag`` marks rows that came from an update.
    """
    cols = [c for c in base.columns if c not in order]
    base_rows = base.select(*cols, *[F.lit(None).cast(updates.schema[o].dataType).alias(o) for o in order], F.lit(0).alias("_prio"))
    update_rows = updates.select(*cols, *order, F.lit(1).alias("_prio"))
    best = latest_by_key(base_rows.unionByName(update_rows), key, ["_prio", *order])
    return best.select(*cols, (F.col("_prio") == 1).alias(flag))
