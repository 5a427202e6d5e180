"""Storage notifications for the upload bucket, decoded into a file manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name suffix of the uploads the ingest reads (case-sensitive).
CSV_SUFFIX = ".csv"


def decode_object_key(key: Column) -> Column:
    """Form-decode an object key: '+' is a space and %XX runs are UTF-8 bytes.

    A '%' that does not start a valid escape is kept as written.
    """
    escaped = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), F.replace(key, F.lit("+"), F.lit(" ")))


def decoded_events(events: DataFrame) -> DataFrame:
    """One row per distinct event_id with the decoded key and whether it announces a CSV upload."""
    distinct = events.dropDuplicates(["event_id"])
    key = decode_object_key(F.col("object_key"))
    return distinct.select(
        "event_id",
        "event_time",
        "event_name",
        "bucket",
        key.alias("object_key"),
        "file_id",
    ).withColumn("is_csv", F.col("event_name").startswith("ObjectCreated") & F.col("object_key").endswith(CSV_SUFFIX))


def file_arrivals(events: DataFrame, csv_only: bool = True) -> DataFrame:
    """One row per announced file_id: ``file_id, bucket, object_key, arrived_at, n_events``.

    A file arrives with its earliest creation event.  With ``csv_only`` only
    keys ending in .csv count; deletes never add or remove a file.
    """
    decoded = decoded_events(events)
    created = decoded.where(F.col("event_name").startswith("ObjectCreated") & F.col("file_id").isNotNull())
    if csv_only:
        created = created.where(F.col("is_csv"))
    return created.groupBy("file_id").agg(
        F.min_by("bucket", F.struct("event_time", "event_id")).alias("bucket"),
        F.min_by("object_key", F.struct("event_time", "event_id")).alias("object_key"),
        F.min("event_time").alias("arrived_at"),
        F.countDistinct("event_id").alias("n_events"),
    )
