"""Keyed stores that rewrite only what a batch changes.

A store is a Parquet table partitioned by a hash of its key.  The partition column's name holds the number of
partitions, so a store describes itself.  An update reads the partitions that its keys fall into, keeps
those where a row really changes, and replaces these alone; a repeated update finds nothing to change.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.operators.stage_tables import saved

#: Rows for each partition of a new store, about, and the fewest partitions.
ROWS_PER_PARTITION, FEWEST = 100_000, 8
_PREFIX = "hash_of_"


def _partition(key: str, column: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(int(column.removeprefix(_PREFIX)))).cast("int").alias(column)


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def create(rows: DataFrame, path: str, key: str = "id") -> None:
    """Write ``rows``, one for each key, as a new store."""
    rows = saved(rows)
    column = f"{_PREFIX}{max(FEWEST, math.ceil(rows.count() / ROWS_PER_PARTITION))}"
    placed = rows.select("*", _partition(key, column))
    placed.repartition(column).write.partitionBy(column).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows."""
    store = spark.read.parquet(path)
    return store.drop(*[c for c in store.columns if c.startswith(_PREFIX)])


def update(path: str, batch: DataFrame, key: str = "id") -> int:
    """Replace or add the rows of ``batch`` (the store's columns, one row for each key); returns how many changed.

    Rows equal to the stored ones change nothing, and partitions without a changed row keep their files.
    If an update stops midway, running it again completes it.
    """
    store = batch.sparkSession.read.parquet(path)
    [column] = [c for c in store.columns if c.startswith(_PREFIX)]
    values = [c for c in store.columns if c not in (key, column)]
    batch = saved(batch.select(key, *values, _partition(key, column)))
    hit = [r[0] for r in batch.select(column).distinct().collect()]
    old = store.where(F.col(column).isin(hit)).select(key, F.struct(*values).alias("_old"))
    same = F.coalesce(F.struct(*values).eqNullSafe(F.col("_old")), F.lit(False))
    changed = saved(batch.join(old, key, "left").where(~same).select(key, *values, column))
    touched = [r[0] for r in changed.select(column).distinct().collect()]
    if not touched:
        return 0
    kept = store.where(F.col(column).isin(touched)).join(changed.select(key), key, "left_anti")
    merged = saved(kept.select(key, *values, column).unionByName(changed))  # read in full before its files go
    merged.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return changed.count()


def upsert_into(path: str, initial: DataFrame, batch: DataFrame, key: str = "id", flag: str = "from_batch") -> DataFrame:
    """Apply ``batch`` to the store at ``path`` and return its rows, those of the batch marked in ``flag``.

    A store that doesn't exist yet starts with the rows of ``initial``.
    """
    spark = batch.sparkSession
    batch = saved(batch.select(*initial.columns))
    if exists(spark, path):
        update(path, batch, key)
    else:
        create(initial.join(batch.select(key), key, "left_anti").unionByName(batch), path, key)
    marks = batch.select(key, F.lit(True).alias(flag))
    return read(spark, path).join(marks, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
