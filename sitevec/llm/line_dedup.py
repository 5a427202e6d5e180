"""Removal of lines that many sites share, by merged HyperLogLog sketches with exact counts near the threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm.frames import WORD, table

#: A line on at least this many sites is boilerplate.
SITES = 10
#: Relative deviation of a sketch, and how many of them above the threshold are still counted exactly.
DEVIATION = 0.15
BAND = 4


def _bare(line: Column) -> Column:
    """A line without the white space around it, such as the return that ends it in some files."""
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def _lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Each line with a word once per document: its hash, site, document key and id."""
    text = F.col("text")
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site"),
        F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _bare))).alias("line"),
    )
    return rows.where(F.col("line").rlike(WORD)).select("id", "key", "site", F.xxhash64("line").alias("line"))


def shared_lines(docs: DataFrame, sites: int = SITES, site_col: str = "source") -> DataFrame:
    """Hashes of the lines found on at least ``sites`` sites, with the smallest doc_id that has each.

    A sketch per line is merged over the whole table.  Lines found in fewer documents than ``sites`` are out;
    of the others only an estimate more than BAND deviations above the threshold is taken without an exact count.
    """
    lines = _lines(docs, site_col)
    sketched = (
        lines.groupBy("line")
        .agg(F.approx_count_distinct("site", DEVIATION).alias("about"), F.count("*").alias("n"), F.min("id").alias("first_id"))
        .where(F.col("n") >= sites)
    )
    high = sites / max(0.1, 1 - BAND * DEVIATION)
    sure = sketched.where(F.col("about") > high).select("line", "first_id")
    near = sketched.where(F.col("about") <= high).select("line", "first_id")
    counted = (
        lines.join(near.select("line"), "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= sites)
    )
    return sure.unionByName(near.join(counted, "line", "left_semi"))


def without_shared_lines(docs: DataFrame, sites: int = SITES, site_col: str = "source") -> DataFrame:
    """Documents as ``row`` with the text left after removing lines that many sites share.

    Of each shared line the first occurrence in the document with the smallest doc_id stays, so the
    corpus loses no text.  Lines are compared without surrounding white space; lines without a word stay.
    A null text stays null; a null site is a site of its own; a document that loses all its lines stays
    with an empty text.  Rows equal in id and text are treated alike, and other columns are kept.

    Returns row (all input columns), text and n_removed, the number of lines removed.
    """
    shared = shared_lines(docs, sites, site_col)
    owned = F.coalesce(F.col("id") == F.col("first_id"), F.col("id").isNull() & F.col("first_id").isNull())
    drops = (
        _lines(docs, site_col)
        .join(shared, "line")
        .select("key", F.struct("line", owned.alias("owned")).alias("drop"))
        .groupBy("key")
        .agg(F.collect_set("drop").alias("drops"))
    )
    packed = docs.select(F.struct("*").alias("row"), F.col("text").alias("whole"), F.xxhash64("doc_id", "text").alias("key"))
    lines = F.transform(F.split("whole", "\n"), lambda x: F.struct(x.alias("text"), F.xxhash64(_bare(x)).alias("line")))
    hashes = F.transform("lines", lambda x: x["line"])
    removed = F.filter("drops", lambda d: ~d["owned"])["line"]
    owned_lines = F.filter("drops", lambda d: d["owned"])["line"]
    stays = F.filter(
        "lines",
        lambda x, i: ~F.array_contains("removed", x["line"])
        & ~(F.array_contains("owned", x["line"]) & (F.array_position("hashes", x["line"]) <= i)),
    )
    touched = (
        packed.join(drops, "key", "left")
        .withColumn("lines", F.when(F.col("drops").isNotNull(), lines))
        .withColumns({"hashes": hashes, "removed": removed, "owned": owned_lines})
        .withColumn("stays", stays)
    )
    return touched.select(
        "row",
        F.when(F.col("drops").isNull(), F.col("whole"))
        .otherwise(F.array_join(F.transform("stays", lambda x: x["text"]), "\n"))
        .alias("text"),
        F.coalesce(F.size("lines") - F.size("stays"), F.lit(0)).alias("n_removed"),
    )


def cleaned(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` with shared lines removed from text, n_chars brought up to date, and all other columns kept."""
    done = without_shared_lines(docs, sites)
    fresh = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return done.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document with its text after line deduplication and the number of lines removed."""
    done = without_shared_lines(table(spark, base_dir, "documents"))
    return done.select("row.doc_id", "row.source", "text", F.col("n_removed").cast("long").alias("n_removed"))
