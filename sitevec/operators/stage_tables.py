"""Durable stage tables: where jobs write stores, stage queues, quarantines and drop logs.

Every job writes under its own folder in the shared checkpoint folder unless
the caller names one.  What a job returns is read back from what it wrote, so
the result no longer depends on recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitevec.session import run_dir, shared_dir


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def write(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def add_batch(df: DataFrame, path: str, job: str) -> DataFrame:
    """Put ``df`` into the table at ``path`` as the batch of ``job`` and return the batch as written.

    Jobs can share a stage queue or log; a rerun replaces its own batch, so no row is doubled.
    """
    return write(df, f"{path}/job={job}")


#: Spark setting under which a query removes its shuffle files when it ends.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    The shuffle files behind it are removed at once: nothing reads them again.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FILE_CLEANUP, before)
