"""Jobs over the uploaded company lists: parsing, cleaning and per-website summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import (
    bucket_employee_size,
    default_location,
    normalize_website,
    website_host,
    website_id,
)
from sitevec.sources.csv_records import REQUIRED_COLUMNS, bind_records, bound_records, file_headers, line_text, records
from sitevec.sources.events import file_arrivals
from sitevec.operators.stage_tables import add_batch, job_dir, write
from sitevec.sources.tables import read_table

RAW_FIELDS = REQUIRED_COLUMNS


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-bound raw records of every uploaded file with a complete header."""
    return bound_records(read_table(spark, base_dir, "csv_lines"))


def clean(recs: DataFrame) -> DataFrame:
    """Apply the website, size and location rules; keep record keys and the raw values."""
    return recs.select(
        "file_id",
        "line_no",
        F.col("company_name"),
        normalize_website(F.col("company_website")).alias("company_website"),
        bucket_employee_size(F.col("employee_size")).alias("employee_size"),
        default_location(F.col("location")).alias("location"),
        F.col("company_website").alias("raw_website"),
        F.col("employee_size").alias("raw_size"),
        F.col("location").alias("raw_location"),
    )


def bad_headers_of(recs: DataFrame) -> DataFrame:
    return file_headers(recs).where(~F.col("header_ok")).select("file_id", "header", "missing")


def parsed_once(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The parsed records of the uploads, written to ``<out>/records`` and read back.

    Jobs that need both the header report and the records parse the files once.
    """
    return write(records(read_table(spark, base_dir, "csv_lines")), f"{out}/records")


def csv_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw company records of the uploads, columns bound by each file's own header.

    Files whose header lacks a required column are reported to ``<out_dir>/bad_headers``.
    """
    out = job_dir(spark, "csv-scan", out_dir)
    recs = parsed_once(spark, base_dir, out)
    write(bad_headers_of(recs), f"{out}/bad_headers")
    return bind_records(recs).select("file_id", "line_no", *RAW_FIELDS)


def normalize_website_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical website of every uploaded record, next to the raw value."""
    recs = raw_records(spark, base_dir)
    return recs.select(
        "file_id",
        "line_no",
        F.col("company_website").alias("raw_website"),
        normalize_website(F.col("company_website")).alias("website"),
    )


def bucket_employee_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee-size label of every uploaded record, next to the raw value."""
    recs = raw_records(spark, base_dir)
    return recs.select(
        "file_id",
        "line_no",
        F.col("employee_size").alias("raw_size"),
        bucket_employee_size(F.col("employee_size")).alias("size"),
    )


def default_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location of every uploaded record with empty values replaced by NA."""
    recs = raw_records(spark, base_dir)
    return recs.select("file_id", "line_no", default_location(F.col("location")).alias("location"))


def clean_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded record with its four cleaned company fields; no record is removed."""
    return clean(raw_records(spark, base_dir)).select(
        "file_id", "line_no", "company_name", "company_website", "employee_size", "location"
    )


def encode_bodies(cleaned: DataFrame) -> DataFrame:
    """The scrape stage's JSON body of each cleaned record; nulls are written, never dropped."""
    body = F.to_json(
        F.struct("company_name", "company_website", "employee_size", "location"),
        {"ignoreNullFields": "false"},
    )
    return cleaned.select("file_id", "line_no", body.alias("body"))


def clean_uploaded_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned records of all uploaded files, as the first stage sends them on.

    Files with an incomplete header are reported to ``<out_dir>/bad_headers``;
    the records are written to the scrape stage table ``<out_dir>/scrape_stage``
    (their JSON bodies to ``<out_dir>/scrape_queue``) and returned from there.
    """
    out = job_dir(spark, "clean-uploads", out_dir)
    recs = parsed_once(spark, base_dir, out)
    write(bad_headers_of(recs), f"{out}/bad_headers")
    cleaned = clean(bind_records(recs)).select("file_id", "line_no", "company_name", "company_website", "employee_size", "location")
    staged = write(cleaned, f"{out}/scrape_stage")
    add_batch(encode_bodies(staged), f"{out}/scrape_queue", "clean_uploads")
    return staged


def latest_records(cleaned: DataFrame, order_cols: list) -> DataFrame:
    """The winning record per canonical website, plus how many records it had.

    ``order_cols`` are sort keys; the greatest tuple wins.  One grouped
    max_by does both: it combines map-side, so a website holding a large
    share of all records costs one candidate row per task before the shuffle.
    """
    rest = [c for c in cleaned.columns if c != "company_website"]
    best = cleaned.groupBy("company_website").agg(
        F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_row"),
        F.count("*").alias("n_records"),
    )
    return best.select("company_website", *[F.col("_row")[c].alias(c) for c in rest], "n_records")


def latest_company_per_website(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row the stores would keep per canonical website: latest upload, then file, then line."""
    cleaned = clean(raw_records(spark, base_dir))
    arrivals = file_arrivals(read_table(spark, base_dir, "upload_events"), csv_only=False)
    dated = cleaned.join(arrivals.select("file_id", "arrived_at"), "file_id")
    latest = latest_records(dated, [F.col("arrived_at"), F.col("file_id"), F.col("line_no")])
    return latest.select(
        website_id(F.col("company_website")).alias("id"),
        "company_name",
        "company_website",
        "employee_size",
        "location",
        "n_records",
    )


def companies_per_website(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records, files and distinct names per canonical website, with its share of all records.

    The per-website table is written once (``<out_dir>/per_website``); the total
    comes from that small table, so the uploads are parsed only once.
    """
    out = job_dir(spark, "per-website", out_dir)
    recs = raw_records(spark, base_dir).select(
        "file_id", "company_name", normalize_website(F.col("company_website")).alias("company_website")
    )
    per_site = write(
        recs.groupBy("company_website").agg(
            F.count("*").alias("n_records"),
            F.countDistinct("file_id").alias("n_files"),
            F.countDistinct("company_name").alias("n_names"),
        ),
        f"{out}/per_website",
    )
    total = per_site.agg(F.sum("n_records")).first()[0] or 0
    return per_site.select(
        "company_website",
        "n_records",
        "n_files",
        "n_names",
        (F.col("n_records") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


def website_quirks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose canonical website is empty or suspicious, with one flag per defect."""
    recs = raw_records(spark, base_dir)
    site = normalize_website(F.col("company_website"))
    host = website_host(F.col("website"))
    flagged = recs.select(
        "file_id", "line_no", F.col("company_website").alias("raw_website"), site.alias("website")
    ).select(
        "*",
        (F.length(host) == 0).alias("empty_host"),
        host.contains(":").alias("has_colon"),
        host.rlike(r"[?#]").alias("has_query"),
        host.rlike(r"(?U)[\s\x1c-\x1f]").alias("has_space"),
        host.rlike(r"\p{Lu}").alias("has_upper"),
    )
    flags = ["empty_host", "has_colon", "has_query", "has_space", "has_upper"]
    any_flag = F.col(flags[0])
    for name in flags[1:]:
        any_flag = any_flag | F.col(name)
    return flagged.where(any_flag)


def size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct websites per employee-size label."""
    cleaned = clean(raw_records(spark, base_dir))
    return cleaned.groupBy("employee_size").agg(
        F.count("*").alias("n_records"), F.countDistinct("company_website").alias("n_websites")
    )


def location_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and files per cleaned location value, compared exactly."""
    cleaned = clean(raw_records(spark, base_dir))
    return cleaned.groupBy("location").agg(
        F.count("*").alias("n_records"), F.countDistinct("file_id").alias("n_files")
    )


def distinct_websites_approx(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct canonical websites."""
    recs = raw_records(spark, base_dir).select(normalize_website(F.col("company_website")).alias("w"))
    return recs.agg(
        F.count("*").alias("n_records"),
        F.approx_count_distinct("w", rsd).cast("double").alias("n_websites"),
    )


def message_encode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JSON body the scrape stage reads, one per cleaned record, added to its queue table.

    Returns the bodies read back from ``<out_dir>/scrape_queue``.
    """
    out = job_dir(spark, "encode", out_dir)
    return add_batch(encode_bodies(clean(raw_records(spark, base_dir))), f"{out}/scrape_queue", "encode")


def csv_header_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each uploaded file's header, the required names it lacks and whether it can be ingested."""
    lines = read_table(spark, base_dir, "csv_lines")
    headers = file_headers(records(lines))
    first = lines.groupBy("file_id").agg(
        F.min_by("object_key", "line_no").alias("object_key"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff"))).alias("has_bom"),
    )
    return first.join(headers, "file_id", "left").select(
        "file_id",
        "object_key",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        F.coalesce("missing", F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])).alias("missing"),
        F.when(F.coalesce("header_ok", F.lit(False)), F.lit("ok")).otherwise(F.lit("bad_header")).alias("status"),
    )


def upload_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: lines, blank lines, records, short records and distinct websites."""
    lines = read_table(spark, base_dir, "csv_lines")
    per_file = lines.groupBy("file_id").agg(
        F.min_by("object_key", "line_no").alias("object_key"),
        F.count("*").alias("n_lines"),
        F.sum(F.when(line_text(F.col("line_no"), F.col("line")) == "", 1).otherwise(0)).alias("n_blank"),
    )
    data = bound_records(lines, keep_bad_headers=True)
    per_records = data.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.sum(F.when(F.col("n_fields") < F.col("n_header"), 1).otherwise(0)).alias("n_short"),
        F.countDistinct(
            F.when(F.col("header_ok"), normalize_website(F.col("company_website")))
        ).alias("n_websites"),
    )
    return per_file.join(per_records, "file_id", "left").select(
        "file_id",
        "object_key",
        "n_lines",
        F.col("n_blank").cast("bigint").alias("n_blank"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
        F.coalesce("n_websites", F.lit(0)).cast("bigint").alias("n_websites"),
    )


def catalog_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ids the uploads would insert into, change in or leave as is in the metadata store."""
    latest = latest_company_per_website(spark, base_dir)
    catalog = read_table(spark, base_dir, "catalog_rows")
    fields = ["company_name", "company_website", "employee_size", "location"]
    stored = catalog.select("id", *[F.col(c).alias(f"_old_{c}") for c in fields], F.lit(True).alias("_stored"))
    joined = latest.join(stored, "id", "left")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "id",
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
        .alias("change"),
        changed.alias("changed_fields"),
    )
