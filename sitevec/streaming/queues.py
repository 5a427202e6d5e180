"""Streams over the stage queues: hourly volume and the two keyed store upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.operators.keyed_store import latest_by_key, read_batches, versioned_current, write_batch
from sitevec.session import run_dir
from sitevec.sources.messages import decode, distinct_messages
from sitevec.sources.tables import read_table
from sitevec.streaming.common import run_to_end, table_stream

META_FIELDS = ["company_name", "company_website", "employee_size", "location"]


def queue_volume_by_hour_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages and deliveries per queue and hour of sent_at, kept current as messages stream in.

    Each micro-batch appends its distinct deliveries, partitioned by day, and
    recounts only the hourly windows it touched: the join with the touched
    days prunes the delivery folders, so a batch costs what its days hold,
    not the whole history.  Late rows update their own window, and
    redeliveries never inflate the distinct message count.
    """
    work_dir = work_dir or run_dir(spark, "queue-volume")
    deliveries_root, windows_root = f"{work_dir}/deliveries", f"{work_dir}/windows"
    stream = table_stream(spark, base_dir, "queue_messages").select(
        "queue", F.date_trunc("hour", "sent_at").alias("window_start"), "message_id", "receive_count"
    )
    day = F.date_format("window_start", "yyyyMMdd")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates().withColumn("day", day).repartition("day")
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{deliveries_root}/batch_id={batch_id}")
        written = spark.read.parquet(f"{deliveries_root}/batch_id={batch_id}")
        touched = written.select("queue", "window_start").distinct()
        seen = spark.read.parquet(deliveries_root).where(F.col("batch_id") <= batch_id)
        # The semi join on the partition column lets dynamic partition pruning skip untouched days.
        seen = seen.join(written.select("day").distinct(), "day", "left_semi").join(touched, ["queue", "window_start"], "left_semi")
        counts = seen.groupBy("queue", "window_start").agg(
            F.countDistinct("message_id").alias("n_messages"),
            F.countDistinct("message_id", "receive_count").alias("n_deliveries"),
        )
        write_batch(counts, windows_root, batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint")
    windows = read_batches(spark, windows_root, _window_schema())
    latest = latest_by_key(windows, ["queue", "window_start"], ["batch_id"])
    return latest.select("queue", "window_start", "n_messages", "n_deliveries")


def _window_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("queue", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("n_messages", T.LongType()),
            T.StructField("n_deliveries", T.LongType()),
        ]
    )


def _queue_upsert(
    spark: SparkSession,
    base_dir: str,
    queue: str,
    shape,
    base: DataFrame,
    work_dir: str,
    side_outputs=None,
) -> DataFrame:
    updates_root, rejects_root = f"{work_dir}/updates", f"{work_dir}/rejected"
    stream = table_stream(spark, base_dir, "queue_messages").where(F.col("queue") == queue)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(distinct_messages(batch))
        rejected = decoded.where(F.col("reason").isNotNull())
        write_batch(rejected.select("message_id", "queue", "reason", "deliveries", "body"), rejects_root, batch_id)
        valid = shape(decoded.where(F.col("reason").isNull()))
        winners = latest_by_key(valid, "id", ["sent_at", "message_id"])
        write_batch(winners, updates_root, batch_id)
        if side_outputs:
            side_outputs(winners, batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint")
    update_schema = shape(decode(distinct_messages(read_table(spark, base_dir, "queue_messages").limit(0)))).schema
    updates = read_batches(spark, updates_root, update_schema).drop("batch_id")
    return versioned_current(base, updates, "id", ["sent_at", "message_id"], "from_stream")


def stream_catalog_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The metadata store kept current from the catalog queue read as a stream."""
    work_dir = work_dir or run_dir(spark, "catalog-stream")

    def shape(valid: DataFrame) -> DataFrame:
        return valid.select("id", *META_FIELDS, "sent_at", "message_id")

    base = read_table(spark, base_dir, "catalog_rows").select("id", *META_FIELDS)
    current = _queue_upsert(spark, base_dir, "catalog", shape, base, work_dir)
    return current.select("id", *META_FIELDS, "from_stream")


def stream_vector_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The vector store kept current from the index queue read as a stream.

    Each batch also emits the metadata copy of every upserted id for the
    catalog stage, under ``<work_dir>/catalog_out``.
    """
    work_dir = work_dir or run_dir(spark, "vector-stream")

    def shape(valid: DataFrame) -> DataFrame:
        return valid.select(
            website_id(F.col("company_website")).alias("id"),
            F.col("embeddings").alias("vector"),
            F.struct(*META_FIELDS).alias("metadata"),
            "sent_at",
            "message_id",
        )

    def emit_metadata(winners: DataFrame, batch_id: int) -> None:
        write_batch(winners.select("id", "metadata.*"), f"{work_dir}/catalog_out", batch_id)

    base = read_table(spark, base_dir, "index_vectors").select(
        "id", F.col("vector").cast("array<double>").alias("vector"), "metadata"
    )
    current = _queue_upsert(spark, base_dir, "index", shape, base, work_dir, emit_metadata)
    return current.select("id", "vector", "metadata", "from_stream")
