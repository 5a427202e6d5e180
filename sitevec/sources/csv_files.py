"""Folders of CSV files, read as numbered lines for the record parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: A line as the text reader gives it, with the file and the split that it comes from.
PLACED_LINE = ["_metadata.file_path as object_key", "_metadata.file_block_start as _split", "value as line"]


def csv_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every ``*.csv`` file of a folder: ``file_id, object_key, line_no, line``.

    A file named by a number has it as its file_id, any other a hash of its path.  Large files are read in
    splits; lines are counted within each split and the counts of the earlier splits added.
    """
    return numbered_lines(spark.read.option("pathGlobFilter", "*.csv").text(folder).selectExpr(*PLACED_LINE))


def numbered_lines(placed: DataFrame) -> DataFrame:
    """The lines of whole files, selected as PLACED_LINE and still in reading order, with their numbers.

    A task reads a split in one piece, so a line's place in it follows from the first id there, and no line is sorted
    or moved.  The table of splits goes to every task; it is no longer than Spark's own list of the files.
    """
    lines = placed.withColumn("_at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("object_key").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("object_key", "_split").agg(F.count("*").alias("n"), F.min("_at").alias("_first"))
    name = F.regexp_extract("object_key", r"([^/]*)\.csv$", 1)
    splits = splits.select(
        "object_key",
        "_split",
        F.coalesce(name.try_cast("bigint"), F.xxhash64("object_key")).alias("file_id"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return lines.join(F.broadcast(splits), ["object_key", "_split"]).select(
        "file_id", "object_key", (F.col("_at") + F.col("_shift")).alias("line_no"), "line"
    )
