"""Mixing sources to target weights: word blocks drawn through per-source index permutations."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import WORD, parts, small_table, table
from sitevec.operators.stage_tables import saved

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and so no block, is taken more often than this.
MOST_REPEATS = 3
#: Words in a block, and output shards that the mix is drawn for.
BLOCK_WORDS = 64
OUTPUT_SHARDS = 8
#: Rows whose place in their source is found by one window, about; slots made from one row at most.
ROWS_PER_CHUNK = 50_000
SLOTS_PER_ROW = 65_536


def targets(sizes: Sequence[float], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, no share above ``most`` times its size, the excess reshared."""
    share, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        if not full:
            for i in open_:
                share[i] = weights[i] * unit
            break
        for i in full:
            share[i] = float(most * sizes[i])
            left -= share[i]
            open_.remove(i)
    return share


def draw_counts(expected: Sequence[float], shards: int, seed: int) -> list[list[int]]:
    """Slots of each source in each output shard.

    Every shard gets the whole part of its expected numbers; what is left of the shard is drawn from the
    multinomial distribution over the fractions.
    """
    rng = random.Random(seed)
    each = [x / shards for x in expected]
    whole = [math.floor(x) for x in each]
    fractions = [x - w for x, w in zip(each, whole)]
    rest = sum(fractions)
    counts = []
    for _ in range(shards):
        n = math.floor(rest) + (rng.random() < rest - math.floor(rest))
        drawn = Counter(rng.choices(range(len(each)), weights=fractions, k=n)) if n else Counter()
        counts.append([w + drawn[i] for i, w in enumerate(whole)])
    return counts


def multiplier(blocks: int, seed: int) -> int:
    """A number without a common factor with ``blocks``; multiplying by it permutes the indexes.

    It is small enough that no index times it, plus a shift, passes 63 bits.
    """
    rng = random.Random(seed)
    while True:
        factor = rng.randrange(1, max(2, min(1 << 31, (1 << 62) // blocks)))
        if math.gcd(factor, blocks) == 1:
            return factor


def mixed_blocks(
    docs: DataFrame, columns: Sequence[str], block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 11
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan and draw the mix; returns (rows, sources, draws).

    ``rows`` has a row per document: ``at`` (its number), the asked ``columns``, source number and size in
    words.  ``sources`` has number, source_size and target.  ``draws`` has a row for each block drawn and
    document in it: at, shard, slot, skip (words of the document before the piece) and n_words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    keys = docs.select(*columns, F.col("source").alias("_source"), size.alias("_size"), F.xxhash64("doc_id", "text").alias("_tie"))
    keys = saved(keys).withColumn("at", F.monotonically_increasing_id())
    totals = keys.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()
    totals = sorted(totals, key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["size"] for r in totals]
    target = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))])
    blocks = [max(1, -(-n // block_words)) for n in sizes]
    expected = [t * b / n if n else 0.0 for t, b, n in zip(target, blocks, sizes)]
    sources = small_table(
        docs.sparkSession,
        (
            {"name": r["_source"], "number": i, "source_size": r["size"], "target": target[i], "blocks": blocks[i]}
            for i, r in enumerate(totals)
        ),
        "name string, number int, source_size long, target double, blocks long",
    )
    rows = keys.join(F.broadcast(sources.select("name", "number")), F.col("_source").eqNullSafe(F.col("name"))).drop("name")
    return rows, sources, _draws(rows, totals, blocks, expected, block_words, shards, seed)


def _draws(
    rows: DataFrame, totals: list, blocks: list[int], expected: list[float], block_words: int, shards: int, seed: int
) -> DataFrame:
    spark = rows.sparkSession
    # blocks: the words of a source in one line, cut every block_words words
    chunks = parts(sum(r["rows"] for r in totals), ROWS_PER_CHUNK, 16)
    placed = rows.where("_size > 0").select("at", "number", "_size", "_tie", F.pmod("_tie", F.lit(chunks)).alias("chunk"))
    ahead = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("number", "chunk").agg(F.sum("_size").alias("words"))
    sums = sums.select("number", "chunk", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "chunk").orderBy("_tie", "at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(sums, ["number", "chunk"])
    placed = placed.withColumn("start", F.col("before") + F.col("inside"))
    first = F.expr(f"start div {block_words}")
    packed = placed.select(
        "at", "number", "start", "_size", F.explode(F.sequence(first, F.expr(f"(start + _size - 1) div {block_words}"))).alias("block")
    )
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("_size"), (F.col("block") + 1) * block_words)
    packed = packed.select("at", "number", "block", (begin - F.col("start")).alias("skip"), (end - begin).alias("n_words"))
    # slots: each source fills its slots in the order of the shards, going through its blocks again and again
    used = [0] * len(blocks)
    cells = []
    for shard, counts in enumerate(draw_counts(expected, shards, seed)):
        slot = 0
        for i, n in enumerate(counts):
            taken = min(n, MOST_REPEATS * blocks[i] - used[i])
            if taken > 0:
                cells.append({"shard": shard, "number": i, "slot": slot, "index": used[i], "n": taken, "blocks": blocks[i]})
                used[i] += taken
                slot += taken
    plan = small_table(spark, cells, "shard int, number int, slot long, index long, n long, blocks long")
    turns = small_table(
        spark,
        (
            {"number": i, "turn": t, "factor": multiplier(b, seed + 31 * i + t), "shift": random.Random(f"{seed} {i} {t}").randrange(b)}
            for i, b in enumerate(blocks)
            for t in range(MOST_REPEATS)
        ),
        "number int, turn long, factor long, shift long",
    )
    strips = plan.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLOTS_PER_ROW).cast("long"))))
    slots = strips.repartition(parts(sum(used), SLOTS_PER_ROW * 4, 12), "shard", "number", "from").select(
        "shard", "number", "blocks", "slot", "index",
        F.explode(F.sequence(F.col("from"), F.least(F.col("from") + SLOTS_PER_ROW, F.col("n")) - 1)).alias("i"),
    )
    slots = slots.select(
        "shard", "number", "blocks", (F.col("slot") + F.col("i")).alias("slot"), (F.col("index") + F.col("i")).alias("index"),
    ).withColumn("turn", F.expr("index div blocks"))
    permuted: Column = (F.col("index") % F.col("blocks") * F.col("factor") + F.col("shift")) % F.col("blocks")
    slots = slots.join(F.broadcast(turns), ["number", "turn"]).select("shard", "number", "slot", permuted.alias("block"))
    # the planner can't foresee how many slots the small plan unfolds into, and would broadcast them
    return packed.join(slots.hint("merge"), ["number", "block"]).select("at", "shard", "slot", "skip", "n_words")


def mix_report(docs: DataFrame) -> DataFrame:
    """How much the mix takes of every document.

    Sizes count words, runs of characters other than ASCII white space.  All words together are shared
    between the sources by WEIGHTS, in the order of the sources' code points with null last; no source gets
    more than MOST_REPEATS times its size.  Null and empty texts have no words and are not taken; repeated
    rows are rows of their own; the same table gives the same mix.

    Returns doc_id, size, source_size and target (both of its source, in words) and taken (words that the
    mix takes, repeats counted).
    """
    rows, sources, draws = mixed_blocks(docs, ["doc_id"])
    taken = draws.groupBy("at").agg(F.sum("n_words").alias("taken"))
    return (
        rows.join(taken, "at", "left")
        .join(F.broadcast(sources), "number")
        .select("doc_id", F.col("_size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_texts(docs: DataFrame, block_words: int = 512) -> DataFrame:
    """The mix itself: a row, with the columns of ``docs``, for each piece of a document in a drawn block.

    ``text`` is the piece with its own white space, ``n_chars`` its length.  Blocks are longer than in the
    report, so most pieces are whole paragraphs.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    rows, _, draws = mixed_blocks(packed, ["row"], block_words)
    pieces = draws.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "skip", "n_words"))).alias("pieces"))
    words = F.regexp_extract_all("whole", F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    texts = F.transform("pieces", lambda p: F.array_join(F.slice("words", p["skip"] + 1, p["n_words"]), ""))
    cut = (
        pieces.join(rows.select("at", "row", F.col("row.text").alias("whole")), "at")
        .withColumn("words", words)
        .select("row", F.explode(texts).alias("text"))
    )
    fresh = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all stored documents, per document."""
    return mix_report(table(spark, base_dir, "documents"))
