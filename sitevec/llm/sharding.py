"""Uniform shuffling of rows into shards of exact size, by a hypergeometric communication matrix."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import parts, small_table, table
from sitevec.operators.stage_tables import saved

SHARDS = 24
#: Rows that are permuted together, about.
ROWS_PER_PART = 1_000_000
LEAST_PARTS = 64


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """Number of good items among ``drawn`` taken from ``good`` and ``bad`` ones, without replacement.

    Walks outwards from the most probable number, so a draw takes about as many steps as the standard
    deviation and works for any size.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    peak = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left = rng.random() - peak
    down, up, p_down, p_up = mode, mode, peak, peak
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if p_up + p_down < 1e-300:
            break
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard, as a uniform shuffle would.

    Row sums are the sizes of the parts; column sums differ by at most one.
    """
    rng = random.Random(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        rest, sent = sum(room), []
        for s in range(shards):
            rest -= room[s]
            sent.append(hypergeometric(rng, room[s], rest, n))
            n -= sent[-1]
            room[s] -= sent[-1]
        matrix.append(sent)
    return matrix


def sharded(df: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Every row of ``df`` as ``row`` with its shard and its slot in the shard.

    The result is a uniform random shuffle of the rows: parts of the table are permuted, send exact
    numbers of rows to every shard, and each shard is permuted again.  Shard sizes differ by at most one,
    slots run from 0 without gaps.  Rows are told apart by where they stand, so repeated rows and nulls
    are dealt out like any others; equal rows are not kept together.  No rows give no rows.
    """
    whole = saved(df.select(F.struct("*").alias("row"))).withColumn("at", F.monotonically_increasing_id())
    total = whole.count()
    n_parts = parts(total, ROWS_PER_PART, LEAST_PARTS)
    whole = whole.withColumn("draw", F.xxhash64("at", F.lit(seed)))
    whole = whole.withColumn("part", F.pmod("draw", F.lit(n_parts)).cast("int"))
    counts = {r["part"]: r["count"] for r in whole.groupBy("part").count().collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(n_parts)], shards, seed)
    plan = small_table(df.sparkSession, ({"part": p, "sent": sent} for p, sent in enumerate(matrix)), "part int, sent array<long>")
    ends = F.aggregate(
        "sent", F.array(F.lit(0).cast("long")), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    )
    plan = plan.select("part", F.explode(F.arrays_zip(
        F.slice(ends, 1, shards).alias("first"), F.slice(ends, 2, shards).alias("end"), F.sequence(F.lit(0), F.lit(shards - 1)).alias("shard"),
    )).alias("to")).select("part", "to.*")
    local = whole.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("draw", "at")) - 1)
    sent = local.join(F.broadcast(plan.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("end", "first", "shard"))).alias("to"))), "part")
    shard = F.filter("to", lambda x: (x["first"] <= F.col("place")) & (F.col("place") < x["end"]))[0]["shard"]
    moved = sent.select("row", "at", shard.alias("shard"), F.xxhash64("at", F.lit(seed + 1)).alias("again"))
    slices = parts(total, ROWS_PER_PART * shards, 8)
    moved = moved.withColumn("slice", F.shiftrightunsigned("again", 32) * slices / F.lit(float(1 << 32)))
    moved = moved.withColumn("slice", F.col("slice").cast("int"))
    sizes = moved.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "slice").orderBy("again", "at")
    return (
        moved.withColumn("place", F.row_number().over(within) - 1)
        .join(sizes, ["shard", "slice"])
        .select("row", F.col("shard").cast("int").alias("shard"), (F.col("before") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every stored document, with its stored size and the checksum of its text."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return sharded(docs).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
