"""Jobs over the vector store and the metadata store: identity, audits, repair and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.functions.vectors import STORED_DIMS, is_all_zero, l2_norm
from sitevec.operators.partitioned_store import upsert_into
from sitevec.plans.embeddings import latest_usable, responses, with_stored_form
from sitevec.operators.stage_tables import job_dir, write
from sitevec.sources.tables import read_table

META_FIELDS = ["company_name", "company_website", "employee_size", "location"]

#: Largest distance from 1 of a unit vector's computed norm.
UNIT_TOLERANCE = 1e-3


def count_if(cond) -> F.Column:
    """Number of rows for which ``cond`` holds."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def index_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_vectors")


def catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_rows")


def website_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stores' ids next to the SHA-256 of their stored website, and whether they match."""
    cat = catalog_rows(spark, base_dir).select(F.lit("catalog").alias("source"), "id", F.col("company_website").alias("website"))
    idx = index_vectors(spark, base_dir).select(
        F.lit("index").alias("source"), "id", F.col("metadata.company_website").alias("website")
    )
    both = cat.unionByName(idx)
    computed = website_id(F.col("website"))
    return both.select("source", "id", "website", computed.alias("computed_id"), F.coalesce(computed == F.col("id"), F.lit(False)).alias("matches"))


def store_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids held by only one store, or whose metadata differs between the stores."""
    idx = index_vectors(spark, base_dir).select(
        "id", *[F.col(f"metadata.{c}").alias(f"i_{c}") for c in META_FIELDS], F.lit(True).alias("_in_index")
    )
    cat = catalog_rows(spark, base_dir).select(
        "id", *[F.col(c).alias(f"c_{c}") for c in META_FIELDS], F.lit(True).alias("_in_catalog")
    )
    joined = idx.join(cat, "id", "full_outer")
    differs = F.lit(False)
    for c in META_FIELDS:
        differs = differs | ~F.col(f"i_{c}").eqNullSafe(F.col(f"c_{c}"))
    status = (
        F.when(F.col("_in_catalog").isNull(), F.lit("index_only"))
        .when(F.col("_in_index").isNull(), F.lit("catalog_only"))
        .when(differs, F.lit("metadata_differs"))
    )
    out = joined.select("id", status.alias("status"), F.coalesce("c_company_website", "i_company_website").alias("website"))
    return out.where(F.col("status").isNotNull())


def vector_store_audit(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """Per write batch: wrong widths, zero vectors, non-unit vectors and rows with null metadata."""
    idx = index_vectors(spark, base_dir).withColumn("_norm", l2_norm(F.col("vector")))
    zero = is_all_zero(F.col("vector"))
    null_meta = F.lit(False)
    for c in META_FIELDS:
        null_meta = null_meta | F.col(f"metadata.{c}").isNull()
    return idx.groupBy("batch_id").agg(
        F.count("*").alias("n"),
        count_if(F.size("vector") != dims).alias("n_wrong_dims"),
        count_if(zero).alias("n_zero"),
        count_if(~zero & (F.abs(F.col("_norm") - 1) > UNIT_TOLERANCE)).alias("n_not_unit"),
        count_if(null_meta).alias("n_null_metadata"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def rebuild_catalog_from_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata rows restored from the vector store for ids the metadata store lacks.

    The repaired metadata store (stored rows plus the restored ones) is written
    to ``<out_dir>/metadata_store``; the restored rows are returned.
    """
    out = job_dir(spark, "rebuild-catalog", out_dir)
    idx = index_vectors(spark, base_dir)
    catalog = catalog_rows(spark, base_dir)
    missing = idx.join(catalog.select("id"), "id", "left_anti")
    restored = write(
        missing.select("id", *[F.col(f"metadata.{c}").alias(c) for c in META_FIELDS], F.col("written_at").alias("updated_at")),
        f"{out}/restored",
    )
    write(catalog.select("id", *META_FIELDS, "updated_at").unionByName(restored), f"{out}/metadata_store")
    return restored


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids whose stored vector equals another id's exactly (0.0 equals -0.0)."""
    idx = index_vectors(spark, base_dir).select("id", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")).alias("_v"))
    groups = idx.groupBy("_v").agg(F.count("*").alias("n_same"), F.min("id").alias("group_id"))
    shared = groups.where(F.col("n_same") >= 2)
    return idx.join(shared, "_v").select("id", "n_same", "group_id", is_all_zero(F.col("_v")).alias("all_zero"))


def batch_vectors(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """The latest usable model response per website in stored form, with ``status``.

    ``status`` is 'ok' or 'bad_dimension' (stored form not exactly ``dims`` long).
    """
    best = with_stored_form(latest_usable(responses(spark, base_dir)), dims=dims)
    return best.select(
        website_id(F.col("website")).alias("id"),
        "website",
        "vector",
        F.when(F.size("vector") == dims, F.lit("ok")).otherwise(F.lit("bad_dimension")).alias("status"),
    )


def upsert_vectors(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS, out_dir: str | None = None) -> DataFrame:
    """The vector store after merging each website's latest usable embedding by website id.

    Batch vectors of the wrong length are rejected as 'bad_dimension' into
    ``<out_dir>/rejected``.  The store is kept in ``<out_dir>/vector_store``, partitioned by id: the first run
    there starts from the stored vectors, later ones rewrite only the partitions that change.
    """
    out = job_dir(spark, "upsert-vectors", out_dir)
    candidates = write(batch_vectors(spark, base_dir, dims), f"{out}/batch")
    write(candidates.where(F.col("status") != "ok").select("id", "website", F.size("vector").alias("dims"), "status"), f"{out}/rejected")
    batch = candidates.where(F.col("status") == "ok")
    meta = catalog_rows(spark, base_dir).select("id", *META_FIELDS)
    accepted = batch.join(meta, "id", "left").select("id", "vector", F.struct(*META_FIELDS).alias("metadata"))
    stored = index_vectors(spark, base_dir).select("id", F.col("vector").cast("array<double>").alias("vector"), "metadata")
    return upsert_into(f"{out}/vector_store", stored, accepted)
