"""Partitioned stores rewrite only the partitions in which a row changes."""

import os

from pyspark.sql import functions as F

from sitevec.operators import partitioned_store as store
from sitevec.plans import stores
from tests.helpers import data_dir


def files(path):
    found = {}
    for folder, _, names in os.walk(path):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_small_batches_leave_other_partitions_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_PARTITION", 50)
    path = os.path.join(scratch, "store")
    # Made-up rows with a nested field and a missing value.
    rows = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.array(F.col("id") * 1.5).alias("vector"), F.when(F.col("id") % 3 > 0, "x").alias("note"))
    store.create(rows, path)
    before = files(path)
    assert len(before) == 100
    batch = rows.where("try_cast(id as long) < 10").withColumn("note", F.lit("new")).unionByName(rows.limit(1).withColumn("id", F.lit("added")))
    assert store.update(path, batch) == 11
    after = files(path)
    touched = {os.path.dirname(f) for f in before.items() ^ after.items() for f in [f[0]]}
    assert 1 <= len(touched) <= 11
    want = rows.where("try_cast(id as long) >= 10").unionByName(batch)
    got = store.read(spark, path)
    assert got.count() == 5001 and want.exceptAll(got).count() == 0
    assert store.update(path, batch) == 0 and store.update(path, batch.limit(0)) == 0 and files(path) == after


def test_upserting_the_same_vectors_again_changes_no_file(spark, scratch):
    base = data_dir("sf0.01")
    once = {str(r) for r in stores.upsert_vectors(spark, base, out_dir=scratch).collect()}
    before = files(os.path.join(scratch, "vector_store"))
    again = {str(r) for r in stores.upsert_vectors(spark, base, out_dir=scratch).collect()}
    assert once == again and files(os.path.join(scratch, "vector_store")) == before
