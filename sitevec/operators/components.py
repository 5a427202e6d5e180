"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.operators.stage_tables import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of every node on its smallest neighbour: the larger ones, or the smaller ones and itself."""
    if large:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = seen.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    hung = seen.join(least, "u")
    if large:
        hung = hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return hung.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Every linked node that can reach a smaller one, with the smallest it can reach.

    ``edges`` holds two columns of one orderable type, ``u`` and ``v``, in any order; self links,
    repeated links and links with a null are ignored.  Returns ``node`` and ``root``; the
    smallest node of a component has no row.  A node with very many links is never gathered: minima combine before the shuffle,
    and the join that follows can be split.  An empty table gives an empty result.
    """
    now = saved(edges.select("u", "v").where("u <> v").distinct())
    state = _state(now)
    while state[0]:
        now = saved(_star(_star(now, large=True), large=False))
        if (new := _state(now)) == state:
            break
        state = new
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
