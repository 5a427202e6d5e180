"""Jobs over embedding-model responses: filtering, shortening, normalising and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.functions.vectors import (
    STORED_DIMS,
    as_doubles,
    divide_by,
    dot,
    is_all_zero,
    l2_norm,
    truncate_dimensions,
    usable,
)
from sitevec.operators.ordered import with_previous
from sitevec.operators.stage_tables import job_dir, write
from sitevec.sources.tables import read_table

#: Width of a well-formed model response.
MODEL_DIMS = 1536


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embedding_responses")


def with_stored_form(df: DataFrame, vec: str = "embedding", dims: int = STORED_DIMS) -> DataFrame:
    """Adds ``norm`` (of the shortened vector) and ``vector`` (its unit-length form).

    The norm is its own column so it is computed once per row, not per value.
    """
    short = df.withColumn("_short", truncate_dimensions(as_doubles(F.col(vec)), dims))
    normed = short.withColumn("norm", l2_norm(F.col("_short")))
    return normed.withColumn("vector", divide_by(F.col("_short"), F.col("norm"))).drop("_short")


def drop_failed_embeddings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Responses with a usable embedding; all-zero vectors and any width stay.

    The dropped responses are recorded as 'embed_failed' in ``<out_dir>/dropped``.
    """
    out = job_dir(spark, "drop-failed", out_dir)
    res = responses(spark, base_dir)
    failed = res.where(~usable(F.col("embedding"))).select("response_id", "website", F.lit("embed_failed").alias("status"), "error")
    write(failed, f"{out}/dropped")
    return res.where(usable(F.col("embedding"))).select(
        "response_id", "website", F.size("embedding").alias("dims")
    )


def truncate_dimensions_job(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """First ``dims`` values of each usable embedding, as doubles; never padded."""
    res = responses(spark, base_dir).where(usable(F.col("embedding")))
    vec = truncate_dimensions(as_doubles(F.col("embedding")), dims)
    return res.select("response_id", vec.alias("vector")).withColumn("dims", F.size("vector"))


def l2_normalize(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """Each shortened usable embedding scaled to unit length (zero vectors unchanged)."""
    res = responses(spark, base_dir).where(usable(F.col("embedding")))
    return with_stored_form(res, dims=dims).select("response_id", "norm", "vector")


def latest_usable(res: DataFrame) -> DataFrame:
    """Per website, its latest usable response and the count of all its responses.

    max_by keeps one candidate per website per task before the shuffle, so a
    website with many responses never gathers them in one place.
    """
    per_site = res.groupBy("website").agg(
        F.max_by(
            F.when(usable(F.col("embedding")), F.struct("response_id", "model", "created_at", "embedding")),
            F.when(usable(F.col("embedding")), F.struct("created_at", "response_id")),
        ).alias("_best"),
        F.count("*").alias("n_responses"),
    )
    return per_site.where(F.col("_best").isNotNull()).select(
        "website",
        F.col("_best.response_id").alias("response_id"),
        F.col("_best.model").alias("model"),
        F.col("_best.created_at").alias("created_at"),
        F.col("_best.embedding").alias("embedding"),
        "n_responses",
    )


def latest_embedding_per_site(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """Per website, its latest usable embedding in stored form, ready for the vector store."""
    best = with_stored_form(latest_usable(responses(spark, base_dir)), dims=dims)
    return best.select(
        "website",
        website_id(F.col("website")).alias("id"),
        "response_id",
        "model",
        "created_at",
        "vector",
        "n_responses",
    )


def embedding_response_audit(spark: SparkSession, base_dir: str, model_dims: int = MODEL_DIMS) -> DataFrame:
    """Per model: responses by kind of defect (failed, empty, zero, wrong width) and websites."""
    res = responses(spark, base_dir)
    emb = F.col("embedding")
    n = F.size(emb)
    flags = {
        "n_failed": emb.isNull(),
        "n_empty": emb.isNotNull() & (n == 0),
        "n_zero": emb.isNotNull() & (n > 0) & is_all_zero(emb),
        "n_wrong_dims": emb.isNotNull() & (n > 0) & (n != model_dims),
        "n_ok": emb.isNotNull() & (n == model_dims) & ~is_all_zero(emb),
    }
    return res.groupBy("model").agg(
        F.count("*").alias("n"),
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name) for name, cond in flags.items()],
        F.countDistinct("website").alias("n_websites"),
    )


def _consecutive_cosines(spark: SparkSession, base_dir: str, dims: int) -> DataFrame:
    """Each usable response paired with the previous one of its website, both models and the cosine."""
    res = responses(spark, base_dir).where(usable(F.col("embedding")))
    formed = with_stored_form(res.select("response_id", "website", "model", "created_at", "embedding"), dims=dims)
    formed = formed.select("website", "created_at", "response_id", "model", "vector", l2_norm(F.col("vector")).alias("own_norm"))
    paired = with_previous(formed, "website", ["created_at", "response_id"], ["response_id", "model", "vector", "own_norm"])
    paired = paired.where(F.col("prev_response_id").isNotNull())
    same_len = F.size("vector") == F.size("prev_vector")
    cosine = F.when(
        (F.col("own_norm") == 0) | (F.col("prev_own_norm") == 0) | ~same_len, F.lit(None).cast("double")
    ).otherwise(dot(F.col("vector"), F.col("prev_vector")) / (F.col("own_norm") * F.col("prev_own_norm")))
    return paired.select("website", "response_id", "prev_response_id", "prev_model", "model", cosine.alias("cosine"))


def embedding_drift(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """Cosine between consecutive usable responses of each website, in stored form.

    Consecutive responses are found by a range-partitioned scan (with_previous),
    so a website with a large share of all responses is split over many tasks.
    """
    pairs = _consecutive_cosines(spark, base_dir, dims)
    return pairs.select("website", "response_id", "prev_response_id", "cosine")


def embedding_drift_by_model(spark: SparkSession, base_dir: str, dims: int = STORED_DIMS) -> DataFrame:
    """Drift of stored-form vectors between consecutive responses, per (previous model, model).

    Pairs across a model change show how far a new model version moves a
    website's vector; pairs within one model show its run-to-run drift.
    ``n_scored`` counts pairs with a defined cosine (no zero vector, same
    length); the cosine statistics are over those. The grouping has one key
    per model pair and combines map-side before its shuffle.
    """
    pairs = _consecutive_cosines(spark, base_dir, dims)
    return pairs.groupBy("prev_model", "model").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count("cosine").alias("n_scored"),
        F.avg("cosine").alias("mean_cosine"),
        F.min("cosine").alias("min_cosine"),
        F.countDistinct("website").alias("n_websites"),
    )
