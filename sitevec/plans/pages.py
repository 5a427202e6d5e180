"""Jobs over page fetch attempts: retries, failures, latency and the stored page of each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import normalize_website
from sitevec.operators.html_text import html_to_text, spread
from sitevec.operators.stage_tables import job_dir, write
from sitevec.sources.tables import read_table

#: Minimum text length, in code points, of a usable page.
MIN_TEXT_CHARS = 100

#: Relative rank accuracy of latency percentiles (1 / accuracy of n).
PERCENTILE_ACCURACY = 10000


def attempts(spark: SparkSession, base_dir: str, with_html: bool = False) -> DataFrame:
    """Fetch attempts, one row per attempt_id (double-logged rows are copies)."""
    cols = ["attempt_id", "request_id", "url", "attempt", "started_at", "elapsed_ms", "http_status", "error"]
    if with_html:
        cols.append("html")
    return read_table(spark, base_dir, "page_fetches").select(*cols).dropDuplicates(["attempt_id"])


def latest_pages(fetches: DataFrame) -> DataFrame:
    """Per url, its latest status-200 attempt: ``url, html, fetched_at, attempt_id``.

    Uses a grouped max_by so each task keeps one candidate per url before the
    shuffle; a url with many attempts costs no more than one row per task.
    """
    ok = fetches.where(F.col("http_status") == 200)
    best = ok.groupBy("url").agg(
        F.max_by(F.struct("html", "started_at", "attempt_id"), F.struct("started_at", "attempt_id")).alias("_p")
    )
    return best.select(
        "url",
        F.col("_p.html").alias("html"),
        F.col("_p.started_at").alias("fetched_at"),
        F.col("_p.attempt_id").alias("attempt_id"),
    )


def page_texts(spark: SparkSession, base_dir: str, urls: DataFrame | None = None) -> DataFrame:
    """Per url, the collapsed text of its current page (null when the page has no body).

    With ``urls``, a table of one column, only the pages of those urls are read and parsed.
    """
    fetches = read_table(spark, base_dir, "page_fetches")
    if urls is not None:
        fetches = fetches.join(urls.toDF("url").distinct(), "url", "left_semi")
    pages = latest_pages(fetches)
    pages = spread(pages, "url")
    return pages.select("url", "fetched_at", "attempt_id", html_to_text(F.col("html")).alias("text"))


def html_to_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every successful attempt that returned a body."""
    ok = (
        read_table(spark, base_dir, "page_fetches")
        .where((F.col("http_status") == 200) & F.col("html").isNotNull())
        .select("attempt_id", "url", "html")
        .dropDuplicates(["attempt_id"])
    )
    ok = spread(ok, "attempt_id")
    text = ok.select("attempt_id", "url", html_to_text(F.col("html")).alias("text"))
    return text.select("attempt_id", "url", "text", F.length("text").alias("n_chars"))


def page_outcomes(spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Every fetched url with its page text and ``status``: 'ok', 'too_short' or 'fetch_failed'."""
    urls = attempts(spark, base_dir).select("url").distinct()
    texts = page_texts(spark, base_dir).withColumn("n_chars", F.length("text"))
    status = (
        F.when(F.col("text").isNull(), F.lit("fetch_failed"))
        .when(F.col("n_chars") < min_chars, F.lit("too_short"))
        .otherwise(F.lit("ok"))
    )
    return urls.join(texts, "url", "left").select("url", "text", "n_chars", status.alias("status"))


def min_text_filter(
    spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS, out_dir: str | None = None
) -> DataFrame:
    """Urls whose current page yields at least ``min_chars`` code points of text.

    Every fetched url is classified once into ``<out_dir>/url_outcomes`` ('ok',
    'too_short' or 'fetch_failed'); the kept texts are returned from there.
    """
    out = job_dir(spark, "min-text", out_dir)
    outcomes = write(page_outcomes(spark, base_dir, min_chars), f"{out}/url_outcomes")
    return outcomes.where(F.col("status") == "ok").select("url", "text", "n_chars")


def duplicate_page_texts(spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Texts shared by two or more urls' current pages (parked domains and copies)."""
    texts = page_texts(spark, base_dir).withColumn("n_chars", F.length("text")).where(F.col("n_chars") >= min_chars)
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    groups = texts.groupBy("text_sha256").agg(
        F.count("*").alias("n_urls"),
        F.array_sort(F.collect_list("url")).alias("urls"),
        F.first("n_chars").alias("n_chars"),
    )
    return groups.where(F.col("n_urls") >= 2)


def fetch_with_retry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fetch request: attempts made, success, first successful attempt and final outcome.

    The per-request record of attempts, status and error is written to
    ``<out_dir>/fetch_log`` and returned from there.
    """
    out = job_dir(spark, "fetch-log", out_dir)
    fetches = read_table(spark, base_dir, "page_fetches")
    ok = F.col("http_status") == 200
    per_request = fetches.groupBy("request_id").agg(
        F.first("url").alias("url"),
        F.countDistinct("attempt_id").cast("int").alias("n_attempts"),
        F.max(F.coalesce(ok, F.lit(False))).alias("succeeded"),
        F.min(F.when(ok, F.col("attempt"))).alias("success_attempt"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.max_by("error", "attempt").alias("final_error"),
        F.min("started_at").alias("first_started_at"),
        F.min_by("html", F.when(ok, F.col("attempt"))).alias("html"),
    )
    return write(per_request, f"{out}/fetch_log")


def retry_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per attempt number: attempts, successes, success rate, 404s and timeouts."""
    tried = attempts(spark, base_dir)
    per = tried.groupBy("attempt").agg(
        F.count("*").alias("n_attempts"),
        F.sum(F.when(F.col("http_status") == 200, 1).otherwise(0)).cast("bigint").alias("n_success"),
        F.sum(F.when(F.col("http_status") == 404, 1).otherwise(0)).cast("bigint").alias("n_404"),
        F.sum(F.when(F.col("http_status").isNull(), 1).otherwise(0)).cast("bigint").alias("n_timeout"),
    )
    return per.select(
        "attempt", "n_attempts", "n_success", (F.col("n_success") / F.col("n_attempts")).alias("success_rate"), "n_404", "n_timeout"
    )


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    tried = attempts(spark, base_dir)
    return tried.groupBy("request_id", "url").agg(
        F.min("started_at").alias("started_at"),
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("succeeded"),
        F.max_by("http_status", "attempt").alias("last_status"),
    )


def fetch_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per url: requests, failed requests, failure rate, the latest outcome and timeouts."""
    tried = attempts(spark, base_dir)
    per_attempts = tried.groupBy("url").agg(
        F.max_by(F.struct("http_status", "error"), F.struct("started_at", "attempt_id")).alias("_last"),
        F.sum(F.when(F.col("http_status").isNull(), 1).otherwise(0)).cast("bigint").alias("n_timeouts"),
    )
    per_requests = _requests(spark, base_dir).groupBy("url").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.when(F.col("succeeded"), 0).otherwise(1)).cast("bigint").alias("n_failed"),
    )
    return per_requests.join(per_attempts, "url").select(
        "url",
        "n_requests",
        "n_failed",
        (F.col("n_failed") / F.col("n_requests")).alias("failure_rate"),
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
        "n_timeouts",
    )


def refetch_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls whose most recent fetch request failed on every attempt."""
    reqs = _requests(spark, base_dir)
    per_url = reqs.groupBy("url").agg(
        F.max_by(F.struct("succeeded", "started_at", "last_status"), F.struct("started_at", "request_id")).alias("_latest"),
        F.sum(F.when(F.col("succeeded"), 0).otherwise(1)).cast("bigint").alias("n_failed_requests"),
        F.max("succeeded").alias("ever_succeeded"),
    )
    return per_url.where(~F.col("_latest.succeeded")).select(
        "url",
        F.col("_latest.started_at").alias("failed_at"),
        F.col("_latest.last_status").alias("last_status"),
        "n_failed_requests",
        "ever_succeeded",
    )


def fetch_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per response status (null for timeouts and errors): attempts and p50/p95/p99 latency."""
    tried = attempts(spark, base_dir)
    per = tried.groupBy("http_status").agg(
        F.count("*").alias("n"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_p"),
    )
    return per.select(
        "http_status",
        "n",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p95"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


def upload_websites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical websites named by the uploaded records."""
    from sitevec.plans.uploads import raw_records

    return raw_records(spark, base_dir).select(normalize_website(F.col("company_website")).alias("company_website")).distinct()


def fetch_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every canonical website of the uploads with its stored page (or none) and attempt count."""
    sites = upload_websites(spark, base_dir)
    fetches = read_table(spark, base_dir, "page_fetches")
    pages = latest_pages(fetches).withColumnRenamed("url", "company_website")
    counts = (
        fetches.groupBy("url")
        .agg(F.countDistinct("attempt_id").alias("n_attempts"))
        .withColumnRenamed("url", "company_website")
    )
    return (
        sites.join(pages, "company_website", "left")
        .join(counts, "company_website", "left")
        .select("company_website", "html", "fetched_at", F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"))
    )
