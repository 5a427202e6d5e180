"""Upkeep of the stores: what changed, what needs a new embedding, and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.functions.vectors import STORED_DIMS, as_doubles, divide_by, is_all_zero, l2_norm, truncate_dimensions, usable
from sitevec.operators.html_text import html_to_text, spread
from sitevec.operators.stage_tables import job_dir, write
from sitevec.plans.pages import MIN_TEXT_CHARS, attempts
from sitevec.plans.stores import META_FIELDS, UNIT_TOLERANCE
from sitevec.plans.uploads import clean, raw_records
from sitevec.sources.events import file_arrivals
from sitevec.sources.tables import read_table


def company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a website's name, size and location stayed the same over successive uploads.

    An upload counts once per website, with its last record.  Uploads follow each other by arrival, then
    file_id; a value that returns later starts a new period.
    """
    values = ["company_name", "employee_size", "location"]
    per_file = clean(raw_records(spark, base_dir)).groupBy("company_website", "file_id").agg(
        F.max_by(F.struct(*values), "line_no").alias("now")
    )
    arrivals = file_arrivals(read_table(spark, base_dir, "upload_events"), csv_only=False)
    versions = per_file.join(arrivals.select("file_id", "arrived_at"), "file_id")
    in_order = Window.partitionBy("company_website").orderBy("arrived_at", "file_id")
    changed = ~F.col("now").eqNullSafe(F.lag("now").over(in_order))
    periods = (
        versions.withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(in_order).cast("int"))
        .groupBy("company_website", "period")
        .agg(F.first("now").alias("now"), F.min("arrived_at").alias("valid_from"), F.count("*").alias("n_files"))
    )
    following = Window.partitionBy("company_website").orderBy("period")
    return periods.select(
        website_id(F.col("company_website")).alias("id"),
        "period",
        "company_website",
        *[F.col(f"now.{c}").alias(c) for c in values],
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "n_files",
    )


def pages_to_reembed(spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Urls whose current page text is long enough and differs from the text that was embedded last.

    ``reason`` is 'new' (never embedded), 'unknown' (no stored page from before the embedding) or 'changed'.
    """
    done = (
        read_table(spark, base_dir, "embedding_responses")
        .where(usable(F.col("embedding")))
        .groupBy(F.col("website").alias("url"))
        .agg(F.max("created_at").alias("embedded_at"))
    )
    pages = spread(attempts(spark, base_dir, with_html=True).where("http_status = 200"), "attempt_id")
    text = F.coalesce(html_to_text(F.col("html")), F.lit(""))
    texts = pages.select("url", F.struct("started_at", "attempt_id").alias("at"), text.alias("text")).join(done, "url", "left")
    embedded = (F.col("at.started_at") <= F.col("embedded_at")) & (F.length("text") >= min_chars)
    per_url = texts.groupBy("url").agg(
        F.max_by("text", "at").alias("text"),
        F.max_by("text", F.when(embedded, F.col("at"))).alias("before"),
        F.max("embedded_at").alias("embedded_at"),
    )
    reason = (
        F.when(F.col("embedded_at").isNull(), F.lit("new"))
        .when(F.col("before").isNull(), F.lit("unknown"))
        .when(F.col("before") != F.col("text"), F.lit("changed"))
    )
    rows = per_url.where(F.length("text") >= min_chars).withColumn("reason", reason)
    return rows.where("reason is not null").select("url", "reason", "text", "embedded_at")


def repair_vector_store(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, dims: int = STORED_DIMS
) -> DataFrame:
    """The vector store with vectors cut to ``dims`` values of unit length and missing metadata filled in.

    ``status`` is 'ok', 'repaired' or 'needs_embedding'; vectors of the last kind stay as they are.  The store
    is written to ``<out_dir>/vector_store``, the ids to embed again to ``<out_dir>/needs_embedding``.
    """
    out = job_dir(spark, "repair-vectors", out_dir)
    known = read_table(spark, base_dir, "catalog_rows").select("id", F.struct(*META_FIELDS).alias("known"))
    rows = read_table(spark, base_dir, "index_vectors").select("id", as_doubles(F.col("vector")).alias("vector"), "metadata")
    rows = rows.join(known, "id", "left").withColumn("head", truncate_dimensions(F.col("vector"), dims))
    finite = F.forall("head", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fits = F.coalesce((F.size("head") == dims) & finite & ~is_all_zero(F.col("head")), F.lit(False))
    filled = [F.coalesce(F.col(f"metadata.{c}"), F.col(f"known.{c}")).alias(c) for c in META_FIELDS]
    rows = rows.select("id", "vector", "head", "metadata", F.struct(*filled).alias("full"), fits.alias("fits"))
    rows = rows.withColumn("norm", F.when(F.col("fits"), l2_norm(F.col("head"))))
    gained = F.lit(False)
    for c in META_FIELDS:
        gained = gained | (F.col(f"metadata.{c}").isNull() & F.col(f"full.{c}").isNotNull())
    mended = (F.size("vector") > dims) | (F.abs(F.col("norm") - 1) > UNIT_TOLERANCE) | gained
    status = F.when(~F.col("fits"), F.lit("needs_embedding")).when(mended, F.lit("repaired")).otherwise(F.lit("ok"))
    vector = F.when(F.col("fits"), divide_by(F.col("head"), F.col("norm"))).otherwise(F.col("vector"))
    store = write(
        rows.select("id", vector.alias("vector"), F.col("full").alias("metadata"), status.alias("status")), f"{out}/vector_store"
    )
    write(store.where("status = 'needs_embedding'").select("id"), f"{out}/needs_embedding")
    return store
