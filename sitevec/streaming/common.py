"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitevec.sources.csv_records import REQUIRED_COLUMNS
from sitevec.sources.tables import read_table

#: Raw records of uploaded files, as streams write them.
RECORD_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS]
)


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table ``name`` of ``base_dir`` as a file stream.

    The table is ``<name>.parquet``, a file or a folder of part files; part files that are added to the
    folder, and files or folders ``<name>-<anything>.parquet`` beside it, are new input of the same stream.
    """
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream on everything available now and wait until it has been processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
