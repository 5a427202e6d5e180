"""Whole-row upserts by key: replacement, idempotence and order independence."""

from sitevec.operators.keyed_store import latest_by_key, upsert, versioned_current


def test_upsert_replaces_and_keeps(spark):
    store = spark.createDataFrame([("a", "old"), ("b", "keep")], "id string, v string")
    batch = spark.createDataFrame([("a", "new"), ("c", "add")], "id string, v string")
    once = upsert(store, batch, "id")
    assert sorted(map(tuple, once.collect())) == [("a", "new", True), ("b", "keep", False), ("c", "add", True)]
    twice = upsert(once.drop("from_batch"), batch, "id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_by_key_breaks_ties_by_second_column(spark):
    df = spark.createDataFrame([("a", 1, "m1", "x"), ("a", 1, "m2", "y"), ("b", 0, "m0", "z")], "id string, t int, mid string, v string")
    got = sorted(map(tuple, latest_by_key(df, "id", ["t", "mid"]).collect()))
    assert got == [("a", 1, "m2", "y"), ("b", 0, "m0", "z")]


def test_versioned_current_is_order_independent(spark):
    base = spark.createDataFrame([("a", "stored"), ("b", "stored")], "id string, v string")
    ups = [("a", "late", 5), ("a", "early", 1), ("c", "new", 2)]
    forward = spark.createDataFrame(ups, "id string, v string, ver int")
    backward = spark.createDataFrame(list(reversed(ups)), "id string, v string, ver int")
    f = sorted(map(tuple, versioned_current(base, forward, "id", ["ver"], "fresh").collect()))
    b = sorted(map(tuple, versioned_current(base, backward, "id", ["ver"], "fresh").collect()))
    assert f == b == [("a", "late", True), ("b", "stored", False), ("c", "new", True)]


def test_previous_row_across_slices_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sitevec.operators.ordered import with_previous

    # One key holds most rows, so it spans many range slices.
    data = [("hot", i, i * 10) for i in range(300)] + [(f"k{j}", i, j) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(data, "k string, t int, v int").repartition(7)
    got = sorted(map(tuple, with_previous(df, "k", ["t"], ["v", "t"]).select("k", "t", "prev_v", "prev_t").collect()))
    w = Window.partitionBy("k").orderBy("t")
    expect = sorted(map(tuple, df.select("k", "t", F.lag("v").over(w), F.lag("t").over(w)).collect()))
    assert got == expect


def test_distributed_row_number_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sitevec.operators.ordered import row_number

    data = [(i % 17, i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b int").repartition(5)
    got = sorted(map(tuple, row_number(df, ["a", "b"], "rn").select("a", "b", "rn").collect()))
    expect = sorted(map(tuple, df.select("a", "b", F.row_number().over(Window.orderBy("a", "b")).alias("rn")).collect()))
    assert got == expect


def test_order_over_many_slices_equals_windows(spark):
    """Large enough for the slice borders to be sampled, with columns that are not carried along."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sitevec.operators.ordered import row_number, with_previous

    df = spark.range(400_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("a"), "id", F.pmod("id", F.lit(7)).alias("k"), F.repeat(F.lit("x"), 30).alias("extra")
    )
    ranked = row_number(df, ["a", "id"], "rn").withColumn("want", F.row_number().over(Window.orderBy("a", "id")))
    assert ranked.where("rn <> want").count() == 0 and ranked.count() == 400_000
    found = with_previous(df, "k", ["a", "id"], ["id"])
    found = found.withColumn("want", F.lag("id").over(Window.partitionBy("k").orderBy("a", "id")))
    assert found.where("not (prev_id <=> want)").count() == 0 and found.count() == 400_000
