"""Exact top-k inner products: long vectors first, partial sums, Cauchy-Schwarz bounds on the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import parts, table, with_python
from sitevec.operators.stage_tables import saved

K = 5
SCALE = 256
#: Every row whose id this number divides is a query.
QUERY_EVERY = 50
#: Rotated components summed before the first bound.
HEAD = 16
#: Vectors in a block of candidates, and of queries.
CANDIDATES, QUERIES = 8192, 1024
#: Candidates bounded at once inside a block.
STEP = 1024


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Integer vectors ``v`` of the rows whose vector and components are all there and finite."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col(vector_col).isNotNull()).where(~bad)
    return whole.select("vec_id", F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("v"))


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors of one width, from summed products, the strongest first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"].to_numpy()).astype(float)
                gram += v.T @ v
        yield pd.DataFrame({"i": range(width), "g": list(gram)})

    rows = vectors.select("v").mapInPandas(products, "i int, g array<double>")
    summed = rows.groupBy("i").agg(F.array(*[F.sum(F.col("g")[j]) for j in range(width)]).alias("g")).collect()
    gram = np.zeros((width, width))
    for r in summed:
        gram[r["i"]] = r["g"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def best_of(queries: pd.DataFrame, block: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of a block for each query that can beat the query's ``bound``."""
    q, v = np.stack(queries["v"].to_numpy()), np.stack(block["v"].to_numpy())
    ids = block["vec_id"].to_numpy(np.int64)
    order = np.lexsort((ids, -(v.astype(float) ** 2).sum(axis=1)))
    v, ids = v[order], ids[order]
    qr, vr = q @ turn, v @ turn
    head = min(HEAD, v.shape[1])
    q_rest = np.linalg.norm(qr[:, head:], axis=1)
    v_rest = np.linalg.norm(vr[:, head:], axis=1)
    q_norm, v_norm = np.linalg.norm(qr, axis=1), np.linalg.norm(vr, axis=1)
    own, rows = queries["row"].to_numpy(np.int64), block["row"].to_numpy(np.int64)[order]
    bound = queries["bound"].fillna(-np.inf).to_numpy(float).copy()
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(len(q))]
    live = np.arange(len(q))
    for start in range(0, len(v), STEP):
        part = slice(start, start + STEP)
        # lengths only fall from here on, so a query whose bound exceeds the longest is done
        live = live[q_norm[live] * v_norm[start] * (1 + 1e-9) + 1e-3 >= bound[live]]
        if not len(live):
            break
        most = qr[live, :head] @ vr[part, :head].T + np.outer(q_rest[live], v_rest[part])
        may = most * (1 + np.sign(most) * 1e-9) + 1e-3 >= bound[live, None]
        for at, row in enumerate(live):
            found = np.flatnonzero(may[at]) + start
            found = found[rows[found] != own[row]]
            if not len(found):
                continue
            score = np.concatenate([best[row][0], v[found] @ q[row]])
            name = np.concatenate([best[row][1], ids[found]])
            keep = np.lexsort((name, -score))[:k]
            best[row] = score[keep], name[keep]
            if len(keep) == k:
                bound[row] = max(bound[row], best[row][0][-1])
    sizes = [len(b[0]) for b in best]
    return pd.DataFrame(
        {
            "query": np.repeat(own, sizes),
            "query_id": np.repeat(queries["vec_id"].to_numpy(np.int64), sizes),
            "vec_id": np.concatenate([b[1] for b in best]).astype(np.int64),
            "score": np.concatenate([b[0] for b in best]).astype(np.int64),
        }
    )


def _search(queries: DataFrame, candidates: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    """Search the candidate blocks that each row of ``queries`` (row, vec_id, v, bound, block) names."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_of(cell[asks], cell[~asks], turn, k)

    both = queries.select("row", "vec_id", "v", "bound", "block", "batch", F.lit(True).alias("asks")).unionByName(
        candidates.select("row", "vec_id", "v", F.lit(None).cast("double").alias("bound"), "block", "batch", F.lit(False).alias("asks"))
    )
    return both.groupBy("block", "batch").applyInPandas(run, "query long, query_id long, vec_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, k: int = K, query_every: int = QUERY_EVERY) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors, exactly.

    Vectors are made of whole numbers, floor(256 x).  Candidates are dealt into blocks by falling length.
    A first pass searches the longest vectors and gives each query a bound; the second pass visits only
    blocks whose longest vector can reach it, and inside a block sums the strongest rotated components and
    bounds the rest by Cauchy-Schwarz.  What may qualify is scored exactly.

    Ties go to the smaller vec_id.  Rows with a null id or an unusable vector take no part; rows with a
    repeated id are queries and candidates of their own; vectors of different widths never meet.  Returns
    query_id, rank (from 1), vec_id and score; a query without candidates has no rows.
    """
    whole = usable(vectors).withColumn("length", F.sqrt(F.aggregate("v", F.lit(0).cast("long"), lambda s, c: s + c * c)))
    whole = saved(whole.withColumn("row", F.monotonically_increasing_id()))
    result = None
    for row in whole.groupBy(F.size("v").alias("width")).count().orderBy("width").collect():
        if row["width"]:
            some = _top_of_width(whole.where(F.size("v") == row["width"]), row["width"], row["count"], k, query_every)
            result = some if result is None else result.unionByName(some)
    if result is None:
        result = whole.sparkSession.createDataFrame([], "query long, query_id long, vec_id long, score long, rank int")
    return result.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _top_of_width(vectors: DataFrame, width: int, count: int, k: int, query_every: int) -> DataFrame:
    vectors = with_python(vectors)
    turn = rotation(vectors, width)
    n_blocks = parts(count, CANDIDATES)
    edges = vectors.select(F.percentile_approx("length", [i / n_blocks for i in range(1, n_blocks)] or [0.5], 10_000)).first()[0]
    edges = sorted(set(edges), reverse=True) if n_blocks > 1 else []
    band = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda e: e > F.col("length"))) if edges else F.lit(0)
    # vectors of one length may be many: a band is cut further by row
    banded = vectors.withColumn("band", band)
    sizes = {r["band"]: (r["count"], r["longest"]) for r in banded.groupBy("band").agg(F.count("*").alias("count"), F.max("length").alias("longest")).collect()}
    cuts = {b: parts(n, 2 * CANDIDATES) for b, (n, _) in sizes.items()}
    starts, blocks = {}, []
    for b in sorted(sizes):
        starts[b] = len(blocks)
        blocks += [sizes[b][1]] * cuts[b]
    top = F.create_map(*[F.lit(x) for b in sizes for x in (b, starts[b])])[F.col("band")]
    cut = F.create_map(*[F.lit(x) for b in sizes for x in (b, cuts[b])])[F.col("band")]
    placed = banded.withColumn("block", (top + F.pmod(F.xxhash64("row"), cut)).cast("int")).select("row", "vec_id", "v", "block")
    batches = parts(count // query_every, QUERIES)
    queries = vectors.where(F.col("vec_id") % query_every == 0).withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int"))
    every = placed.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    begun = queries.select("row", "vec_id", "v", "batch", F.lit(None).cast("double").alias("bound"), F.lit(0).alias("block"))
    first = saved(_search(begun, every.where("block = 0"), turn, k))
    bounds = first.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    bounds = bounds.select(F.col("query").alias("row"), F.when(F.col("n") >= k, F.col("least")).cast("double").alias("bound"))
    reach = F.filter(
        F.transform(F.lit(blocks).cast("array<double>"), lambda x, i: F.struct(x.alias("longest"), i.alias("block"))),
        lambda b: (b["block"] > 0) & (F.col("bound").isNull() | (b["longest"] * F.col("length") * (1 + 1e-9) >= F.col("bound"))),
    )
    again = queries.join(bounds, "row", "left").withColumn("to", F.explode(reach))
    again = again.select("row", "vec_id", "v", "batch", "bound", F.col("to.block").cast("int").alias("block"))
    return _top(first.unionByName(_search(again, every.where("block > 0"), turn, k)), k)


def stored_vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth stored vector."""
    return top_products(table(spark, base_dir, "embeddings"))
