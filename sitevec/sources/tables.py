"""Access to the stored Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitevec.session import configure


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The session gets the SQL settings the jobs rely on (see ``session.JOB_CONF``).
    """
    configure(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
