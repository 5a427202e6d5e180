"""Near-duplicate documents by SimHash, found through anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.operators.components import components
from sitevec.llm.frames import parts, table, with_python
from sitevec.operators.stage_tables import saved

#: Bits of the three segments of a fingerprint.  Two fingerprints that differ in at most
#: MAX_BITS bits differ in at most one bit in one of the segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = 4
#: The first 15 bits of a segment are covered by the Hamming code of that length, whose words
#: lie within one bit of every value; the other bits of a segment stand for themselves.
CODE_BITS = 15
#: Anchor copies that one call of the comparison holds, about.
ROWS_PER_CELL = 400_000
#: Pairs compared at once.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], seed) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    bits = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype="<u8")
    for k in range(0, len(values), 65_536):
        block = values[k : k + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its fingerprint ``fp`` as a signed 64-bit number."""
    narrow = with_python(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInPandas(run, f"doc_id {kind}, fp long")


def _nearest_code_words() -> np.ndarray:
    """For every 15-bit value the word of the Hamming code within one bit of it."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for place in range(CODE_BITS):
        syndrome ^= ((values >> place) & 1) * (place + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copies of fingerprints at their anchors: (anchor, position in ``fps``, whether it is the own anchor).

    In each segment a fingerprint goes to every anchor that is the nearest one of a value within one
    bit of it, so any two fingerprints within one bit of each other in a segment meet at the own
    anchor of either.
    """
    nearest = _nearest_code_words()
    low = np.uint64((1 << CODE_BITS) - 1)
    found = []
    for number, (start, width) in enumerate(SEGMENTS):
        value = (fps >> np.uint64(start)) & np.uint64((1 << width) - 1)
        flips = np.concatenate(([0], 1 << np.arange(width))).astype(np.uint64)
        near = value[:, None] ^ flips[None, :]
        at = (near & ~low) | nearest[(near & low).astype(np.int64)].astype(np.uint64)
        own = at[:, :1]
        order = np.sort(at, axis=1)
        first = np.ones(order.shape, dtype=bool)
        first[:, 1:] = order[:, 1:] != order[:, :-1]
        row, col = np.nonzero(first)
        anchor = order[row, col]
        found.append((anchor | np.uint64(number << 32), row, anchor == own[row, 0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest linked node) that join the same nodes as the links ``a``-``b`` do."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], least)
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(anchor: np.ndarray, fp: np.ndarray, own: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Compare, at each anchor, the fingerprints whose own anchor it is with all that were sent there."""
    order = np.lexsort((~own, anchor))
    anchor, fp, own = anchor[order], fp[order], own[order]
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    size = np.diff(np.append(start, len(anchor)))
    group = np.repeat(np.arange(len(start)), size)
    home = np.flatnonzero(own)
    width = size[group[home]]
    upto = np.cumsum(width)
    k = 0
    while k < len(home):
        base = upto[k] - width[k]
        end = max(k + 1, int(np.searchsorted(upto, base + PAIRS_AT_ONCE, side="right")))
        w = width[k:end]
        left = np.repeat(home[k:end], w)
        right = np.arange(w.sum()) - np.repeat(np.cumsum(w) - w, w) + np.repeat(start[group[home[k:end]]], w)
        near = (np.bitwise_count(fp[left] ^ fp[right]) <= max_bits) & (fp[left] != fp[right])
        if near.any():
            yield forest(fp[left[near]].view(np.int64), fp[right[near]].view(np.int64))
        k = end


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``-``v`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits of each other.

    Fingerprints that are linked at an anchor come back as a spanning forest, not as all their pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the three segments find fingerprints that differ in at most {MAX_BITS} bits")
    fps = with_python(fps)
    copies_each = 42
    cells = parts(fps.count() * copies_each, ROWS_PER_CELL, 12)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for k in range(0, len(values), 20_000):
                block = values[k : k + 20_000]
                anchor, row, own = anchors(block)
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "fp": block[row].view(np.int64), "own": own})

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        fp = cell["fp"].to_numpy(np.int64).view(np.uint64)
        found = list(close_pairs(cell["anchor"].to_numpy(np.int64), fp, cell["own"].to_numpy(bool), max_bits))
        if not found:
            return pd.DataFrame({"u": np.zeros(0, np.int64), "v": np.zeros(0, np.int64)})
        u, v = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"u": u, "v": v})

    sent = fps.select("fp").mapInPandas(send, "anchor long, fp long, own boolean")
    cell = F.pmod(F.xxhash64("anchor"), F.lit(cells)).alias("cell")
    return sent.groupBy(cell).applyInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to.

    Words are runs of other characters than ASCII white space, with A-Z in lower case.  A fingerprint
    is taken over all shingles of ``shingle`` words, repeats included; a text with fewer words is one
    shingle, and a null or empty text has the fingerprint zero, which links like any other.
    Fingerprints that differ in at most ``max_bits`` bits are linked, and ``component_id`` is the
    smallest doc_id reachable over links.  Rows with a repeated id keep a row each; a null id takes
    part but is never the smallest.  Other columns are not read.  No rows give no rows.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    each = saved(fingerprints(docs, shingle))
    named = fingerprint_groups(each, max_bits).select("fp", "component_id")
    return each.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_groups(each: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct fingerprint ``fp`` of the rows (doc_id, fp), with the smallest one of its group as ``root``.

    ``component_id`` is the smallest doc_id of the group; it is null where no document of the group has an id.
    """
    distinct = saved(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    root = components(links(distinct, max_bits))
    grouped = distinct.join(root, distinct.fp == root.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(smallest, "root").select("fp", "root", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns.

    Rows that repeat that id are told apart by their text; of equal rows one stays.  Documents without an id
    are in the groups too, and stay only where no other document of the group has one.
    """
    tie = F.xxhash64("doc_id", "text")
    each = saved(fingerprints(docs.select(tie.alias("doc_id"), "text")).distinct())
    roots = each.join(fingerprint_groups(each).select("fp", "root"), "fp").select(F.col("doc_id").alias("tie"), "root")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), tie.alias("tie"))
    first = docs.select(tie.alias("tie"), order.alias("order")).join(roots, "tie").groupBy("root").agg(F.min("order").alias("order"))
    packed = docs.select(F.struct("*").alias("row"), tie.alias("tie"))
    kept = packed.join(first.select("order.tie"), "tie", "left_semi")
    return kept.withColumn("n", F.row_number().over(Window.partitionBy("tie").orderBy("tie"))).where("n = 1").select("row.*")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: four-word shingles, at most four differing bits."""
    return near_duplicates(table(spark, base_dir, "documents"))
