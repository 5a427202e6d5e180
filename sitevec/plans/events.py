"""Jobs over storage notifications: the decoded manifest, arrival order and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.operators.ordered import row_number
from sitevec.sources.events import decoded_events, file_arrivals
from sitevec.sources.tables import read_table

#: Lateness beyond which an event counts as out of order, in seconds.
LATE_AFTER_S = 3600

#: Events per block of the running-maximum scan.
EVENT_BLOCK = 1 << 16


def upload_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_events")


def file_event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct notification with bucket, decoded key and whether it announces a CSV."""
    return decoded_events(upload_events(spark, base_dir))


def upload_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each announced CSV file once, ranked by its first creation event (ties by lower file_id).

    The rank is a distributed row number (range slices plus offsets), so the
    manifest is never sorted in one task.
    """
    arrivals = file_arrivals(upload_events(spark, base_dir), csv_only=True)
    ranked = row_number(arrivals, ["arrived_at", "file_id"], "arrival_rank")
    return ranked.select(
        "file_id",
        "bucket",
        "object_key",
        F.col("arrived_at").alias("first_event_time"),
        "n_events",
        "arrival_rank",
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = EVENT_BLOCK) -> DataFrame:
    """Adds ``out_col``: the maximum of ``value_col`` over rows with a smaller ``order_col``.

    Rows are cut into blocks of ``order_col`` values; each block is scanned on
    its own and the block maxima are combined over the small block table, so
    no single task ever holds the whole table.
    """
    with_block = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max(value_col).over(in_block))
    blocks = with_block.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    prior = blocks.withColumn(
        "_before", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_blk", "_before")
    joined = local.join(prior, "_blk")
    return joined.withColumn(out_col, F.greatest("_local", "_before")).drop("_blk", "_local", "_before")


def late_upload_events(spark: SparkSession, base_dir: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Notifications more than an hour older than some event with a lower event_id."""
    events = upload_events(spark, base_dir).dropDuplicates(["event_id"]).select("event_id", "event_time", "object_key")
    prior = running_max_before(events, "event_id", "event_time", "prior_max")
    lateness = F.floor((F.unix_micros("prior_max") - F.unix_micros("event_time")) / 1_000_000).cast("bigint")
    flagged = prior.withColumn("lateness_s", lateness)
    return flagged.where(F.col("prior_max").isNotNull() & ((F.unix_micros("prior_max") - F.unix_micros("event_time")) > late_after_s * 1_000_000)).select(
        "event_id", "event_time", "prior_max", "lateness_s", "object_key"
    )
