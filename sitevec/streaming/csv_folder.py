"""A folder of CSV files as a stream: every file that arrives is read once, by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitevec.operators.keyed_store import read_batches, write_batch
from sitevec.operators.stage_tables import saved
from sitevec.plans.uploads import bad_headers_of
from sitevec.session import run_dir
from sitevec.sources.csv_files import PLACED_LINE, numbered_lines
from sitevec.sources.csv_records import bind_records, records
from sitevec.streaming.common import RECORD_SCHEMA, run_to_end

def csv_folder_records(spark: SparkSession, folder: str, work_dir: str | None = None, files_at_once: int = 1000) -> DataFrame:
    """Raw records of all ``*.csv`` files that have come to ``folder`` so far: ``file_id, line_no`` and the company fields.

    Reads what is new since the last run with the same ``work_dir``, ``files_at_once`` files in a batch, and returns the
    records of all runs.  A file belongs to one batch whole, so its records are those of a batch read.  Files lacking a
    required column add no records and are listed in ``<work_dir>/bad_headers``.  Files should be moved into the
    folder complete; one that grows later is not read again.
    """
    work_dir = work_dir or run_dir(spark, "csv-folder")
    reader = spark.readStream.option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_at_once)
    lines = reader.text(folder).selectExpr(*PLACED_LINE)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        recs = saved(records(numbered_lines(batch)))
        write_batch(bad_headers_of(recs), f"{work_dir}/bad_headers", batch_id)
        write_batch(bind_records(recs).select(*RECORD_SCHEMA.names), f"{work_dir}/records", batch_id)

    run_to_end(lines.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint")
    return read_batches(spark, f"{work_dir}/records", RECORD_SCHEMA).drop("batch_id")
