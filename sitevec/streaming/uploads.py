"""Streams over upload notifications: read each new CSV file once, and keep both stores current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitevec.functions.company import website_id
from sitevec.functions.vectors import STORED_DIMS
from sitevec.operators.keyed_store import latest_by_key, read_batches, versioned_current, write_batch
from sitevec.operators.stage_tables import write
from sitevec.plans.ingest import site_embeddings_from_responses
from sitevec.plans.pages import MIN_TEXT_CHARS, page_texts
from sitevec.plans.uploads import clean
from sitevec.session import run_dir
from sitevec.sources.csv_records import REQUIRED_COLUMNS, bound_records
from sitevec.sources.events import CSV_SUFFIX, decode_object_key
from sitevec.sources.tables import read_table
from sitevec.streaming.common import RECORD_SCHEMA, run_to_end, table_stream

META_FIELDS = ["company_name", "company_website", "employee_size", "location"]

def arrivals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation events of CSV uploads as a stream: ``file_id, event_time``."""
    events = table_stream(spark, base_dir, "upload_events")
    created = events.where(
        F.col("event_name").startswith("ObjectCreated")
        & decode_object_key(F.col("object_key")).endswith(CSV_SUFFIX)
        & F.col("file_id").isNotNull()
    )
    return created.select("file_id", "event_time")


_MANIFEST_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())])


def lines_of(spark: SparkSession, base_dir: str, files: DataFrame) -> DataFrame:
    """Stored lines of the given files."""
    return read_table(spark, base_dir, "csv_lines").join(files.select("file_id"), "file_id", "left_semi")


def new_files(spark: SparkSession, batch: DataFrame, manifest_root: str, batch_id: int) -> DataFrame:
    """Files of this micro-batch that no earlier batch has named.

    The manifest keeps, per batch folder, every file named with its earliest creation event in the batch,
    so a later notification of an earlier event is kept too (see ``arrival_times``).  A replay of batch N
    sees only batches before N and rewrites its own folder.
    """
    write_batch(batch.groupBy("file_id").agg(F.min("event_time").alias("arrived_at")), manifest_root, batch_id)
    manifest = read_batches(spark, manifest_root, _MANIFEST_SCHEMA)
    earlier = manifest.where(F.col("batch_id") < batch_id).select("file_id")
    return manifest.where(F.col("batch_id") == batch_id).drop("batch_id").join(earlier, "file_id", "left_anti")


def arrival_times(spark: SparkSession, manifest_root: str) -> DataFrame:
    """The earliest creation event of every file over all batches so far: ``file_id, arrived_at``."""
    manifest = read_batches(spark, manifest_root, _MANIFEST_SCHEMA)
    return manifest.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))


def csv_arrival_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw records of every CSV upload as its notification streams in, each file read once."""
    work_dir = work_dir or run_dir(spark, "csv-arrivals")
    records_root = f"{work_dir}/records"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_files(spark, batch, f"{work_dir}/manifest", batch_id)
        lines = lines_of(spark, base_dir, fresh)
        recs = bound_records(lines).select("file_id", "line_no", *REQUIRED_COLUMNS)
        write_batch(recs, records_root, batch_id)

    run_to_end(arrivals_stream(spark, base_dir).writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint")
    return read_batches(spark, records_root, RECORD_SCHEMA).drop("batch_id")


def ingest_uploads_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, min_chars: int = MIN_TEXT_CHARS
) -> DataFrame:
    """Keep the vector and metadata stores current as upload files arrive.

    Each micro-batch cleans the new files' records and keeps, per website and file, the last record.
    Websites whose stored page passes the length filter and whose latest usable model response has the
    stored width become updates, versioned by file and line.  The stores are the original rows plus, per id,
    the update whose file arrived last; arrival is the earliest notification over all batches, so neither
    batch boundaries nor late notifications change the result, and a replayed batch only rewrites its own
    folder.  Returns the current vector store; ``catalog_after_stream`` gives the metadata store.
    """
    work_dir = work_dir or run_dir(spark, "ingest-stream")
    site_vectors = site_embeddings_from_responses(spark, base_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of(spark, base_dir, new_files(spark, batch, f"{work_dir}/manifest", batch_id))
        records = clean(bound_records(lines)).groupBy("company_website", "file_id").agg(
            F.max_by(F.struct("company_name", "employee_size", "location", "line_no"), "line_no").alias("r")
        )
        write_batch(records.select("company_website", "file_id", "r.*"), f"{work_dir}/records", batch_id)
        latest = spark.read.parquet(f"{work_dir}/records/batch_id={batch_id}")
        texts = page_texts(spark, base_dir, latest.select("company_website")).select(F.col("url").alias("company_website"), "text")
        usable = texts.where(F.length("text") >= min_chars).select("company_website")
        staged = latest.join(usable, "company_website").join(site_vectors, "company_website")
        ok = staged.where(F.size("vector") == STORED_DIMS).withColumn("id", website_id(F.col("company_website")))
        updates = ok.select("id", "vector", F.struct(*META_FIELDS).alias("metadata"), "file_id", "line_no")
        write_batch(updates, f"{work_dir}/updates", batch_id)

    run_to_end(arrivals_stream(spark, base_dir).writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint")
    base = read_table(spark, base_dir, "index_vectors").select(
        "id", F.col("vector").cast("array<double>").alias("vector"), "metadata"
    )
    return versioned_current(base, _updates(spark, work_dir), "id", _VERSION, "from_batch")


_VERSION = ["arrived_at", "file_id", "line_no"]


def _updates(spark: SparkSession, work_dir: str) -> DataFrame:
    """All updates written by ingest_uploads_stream in ``work_dir``, with the arrival of their files."""
    fields = ", ".join(f"{c} string" for c in META_FIELDS)
    schema = T.StructType.fromDDL(f"id string, vector array<double>, metadata struct<{fields}>, file_id bigint, line_no bigint")
    updates = read_batches(spark, f"{work_dir}/updates", schema).drop("batch_id")
    return updates.join(arrival_times(spark, f"{work_dir}/manifest"), "file_id")


def catalog_after_stream(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """The metadata store as of the last batch of ingest_uploads_stream in ``work_dir``."""
    updates = _updates(spark, work_dir).select("id", "metadata.*", *_VERSION)
    base = read_table(spark, base_dir, "catalog_rows").select("id", *META_FIELDS)
    return versioned_current(base, updates, "id", _VERSION, "from_batch")


def ingest_stream_catalog(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the metadata store current as upload files arrive, in step with the vectors of the same ingest.

    Runs the streaming ingest in ``work_dir``, writes the store to ``<work_dir>/metadata_store`` and returns it;
    ``from_stream`` marks the companies that the stream stored.
    """
    work_dir = work_dir or run_dir(spark, "ingest-stream")
    ingest_uploads_stream(spark, base_dir, work_dir)
    catalog = catalog_after_stream(spark, base_dir, work_dir).withColumnRenamed("from_batch", "from_stream")
    return write(catalog, f"{work_dir}/metadata_store")
