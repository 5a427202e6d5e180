"""Jobs over the four stage queues: decoding, quarantine, delivery history and per-stage work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.functions.text import collapse_whitespace
from sitevec.operators.html_text import spread
from sitevec.operators.partitioned_store import upsert_into
from sitevec.operators.keyed_store import latest_by_key, upsert
from sitevec.operators.tokens import TOKEN_CAP, Vocabulary, cap_tokens, count_tokens
from sitevec.plans.pages import MIN_TEXT_CHARS, page_texts
from sitevec.operators.stage_tables import add_batch, job_dir, write
from sitevec.sources.messages import decode, distinct_messages, parsed, valid_messages
from sitevec.sources.tables import read_table

META_FIELDS = ["company_name", "company_website", "employee_size", "location"]

#: Deliveries at which a message counts as poison.
POISON_DELIVERIES = 3

#: Relative rank accuracy of wait-time percentiles (1 / accuracy of n).
PERCENTILE_ACCURACY = 10000


def queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "queue_messages")


def message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages of every queue, one per message_id, as typed company records."""
    valid = valid_messages(queue_messages(spark, base_dir))
    return valid.select("message_id", "queue", "id", *META_FIELDS, "scraped_text", "embeddings")


def rejected(decoded: DataFrame) -> DataFrame:
    """The quarantine rows of decoded messages: ``message_id, queue, reason, deliveries, body``."""
    return decoded.where(F.col("reason").isNotNull()).select("message_id", "queue", "reason", "deliveries", "body")


def decoded_once(spark: SparkSession, base_dir: str, queue: str, out: str) -> DataFrame:
    """One queue's distinct messages decoded once, written to ``<out>/decoded`` and read back.

    Both the quarantine and the upsert read this table, so bodies are parsed once.
    """
    msgs = queue_messages(spark, base_dir).where(F.col("queue") == queue)
    return write(decode(distinct_messages(msgs)), f"{out}/decoded")


def dead_letter_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that cannot be decoded for their stage, with the reason and raw body.

    They are written to the quarantine table ``<out_dir>/quarantine`` and returned from it.
    """
    out = job_dir(spark, "dead-letters", out_dir)
    return write(rejected(decode(distinct_messages(queue_messages(spark, base_dir)))), f"{out}/quarantine")


def message_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery history per message_id; poison when delivered at least three times."""
    hist = distinct_messages(queue_messages(spark, base_dir))
    return hist.select(
        "message_id",
        "queue",
        "sent_at",
        "first_received_at",
        "last_received_at",
        "deliveries",
        "log_rows",
        (F.col("deliveries") >= POISON_DELIVERIES).alias("poison"),
    )


def stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per website: which stage queues carried it, the furthest reached and its latest send."""
    msgs = parsed(distinct_messages(queue_messages(spark, base_dir)))
    site_kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.company_website", "variant"))
    named = msgs.where(site_kind == "STRING").select(
        "message_id",
        "queue",
        "sent_at",
        F.try_variant_get(F.col("_v"), "$.company_website", "string").alias("company_website"),
    )
    stages = ["scrape", "embed", "index", "catalog"]
    per = named.groupBy("company_website").agg(
        *[F.max(F.col("queue") == s).alias(f"in_{s}") for s in stages],
        F.count("*").alias("n_messages"),
        F.max("sent_at").alias("last_sent_at"),
    )
    furthest = F.lit(None).cast("string")
    for s in stages:
        furthest = F.when(F.col(f"in_{s}"), F.lit(s)).otherwise(furthest)
    return per.select(
        "company_website", *[f"in_{s}" for s in stages], furthest.alias("furthest"), "n_messages", "last_sent_at"
    )


def queue_delivery_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per queue: distinct messages and p50/p95/p99 wait from send to first delivery, in ms."""
    hist = distinct_messages(queue_messages(spark, base_dir))
    wait_ms = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")).cast("bigint") / 1000
    waits = hist.select("queue", F.floor(wait_ms).cast("bigint").alias("wait_ms"))
    per = waits.groupBy("queue").agg(
        F.count("*").alias("n_messages"),
        F.percentile_approx("wait_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_p"),
    )
    return per.select(
        "queue",
        "n_messages",
        F.col("_p")[0].alias("p50_ms"),
        F.col("_p")[1].alias("p95_ms"),
        F.col("_p")[2].alias("p99_ms"),
    )


def embed_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct embed-queue messages whose body is an object with a string scraped_text."""
    msgs = parsed(distinct_messages(queue_messages(spark, base_dir).where(F.col("queue") == "embed")))
    kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.scraped_text", "variant"))
    return msgs.where(kind == "STRING").select(
        "message_id", F.try_variant_get(F.col("_v"), "$.scraped_text", "string").alias("scraped_text")
    )


def collapse_whitespace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped texts of the embed queue with whitespace runs collapsed and ends trimmed."""
    texts = embed_texts(spark, base_dir)
    text = collapse_whitespace(F.col("scraped_text"))
    return texts.select("message_id", text.alias("text"), (text != F.col("scraped_text")).alias("changed"))


def count_tokens_job(spark: SparkSession, base_dir: str, vocab: Vocabulary | None = None) -> DataFrame:
    """Code points and byte-pair tokens of every scraped text on the embed queue."""
    texts = spread(embed_texts(spark, base_dir), "message_id")
    return texts.select(
        "message_id",
        F.length("scraped_text").alias("n_chars"),
        count_tokens(F.col("scraped_text"), vocab).alias("n_tokens"),
    )


def truncate_tokens_job(
    spark: SparkSession, base_dir: str, cap: int = TOKEN_CAP, vocab: Vocabulary | None = None
) -> DataFrame:
    """Each scraped text capped at ``cap`` tokens (head kept, tail dropped)."""
    texts = spread(embed_texts(spark, base_dir), "message_id")
    capped = texts.select("message_id", cap_tokens(F.col("scraped_text"), cap, vocab).alias("_c"))
    return capped.select(
        "message_id", F.col("_c.n_tokens").alias("n_tokens"), F.col("_c.truncated").alias("truncated"), F.col("_c.text").alias("text")
    )


def token_budget_report(
    spark: SparkSession, base_dir: str, cap: int = TOKEN_CAP, vocab: Vocabulary | None = None
) -> DataFrame:
    """The embed queue's token load: texts, tokens, the longest text and what the cap drops."""
    counted = count_tokens_job(spark, base_dir, vocab)
    over = F.col("n_tokens") > cap
    agg = counted.agg(
        F.count("*").alias("n_texts"),
        F.sum("n_tokens").cast("bigint").alias("total_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.sum(F.when(over, 1).otherwise(0)).cast("bigint").alias("n_truncated"),
        F.sum(F.when(over, F.col("n_tokens") - cap).otherwise(0)).cast("bigint").alias("tokens_dropped"),
    )
    return agg.select(
        "n_texts",
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        "max_tokens",
        "n_truncated",
        F.coalesce("tokens_dropped", F.lit(0)).cast("bigint").alias("tokens_dropped"),
        (F.coalesce("total_tokens", F.lit(0)) - F.coalesce("tokens_dropped", F.lit(0))).cast("bigint").alias("tokens_sent"),
    )


def index_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid index-queue messages with their website id."""
    valid = valid_messages(queue_messages(spark, base_dir), "index")
    return valid.withColumn("id", website_id(F.col("company_website")))


def vector_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid index message as a vector record: id, vector and nested metadata."""
    msgs = index_messages(spark, base_dir)
    return msgs.select(
        "message_id", "id", F.col("embeddings").alias("vector"), F.struct(*META_FIELDS).alias("metadata")
    )


def metadata_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vector-free metadata copy of each valid index message, sent to the catalog stage.

    The records are added to ``<out_dir>/catalog_stage`` and returned from there.
    """
    out = job_dir(spark, "metadata-records", out_dir)
    records = index_messages(spark, base_dir).select("message_id", "id", *META_FIELDS)
    return add_batch(records, f"{out}/catalog_stage", "metadata_records")


def _winners(msgs: DataFrame, cols: list[str]) -> DataFrame:
    """Latest valid message per id: latest sent_at, then higher message_id."""
    return latest_by_key(msgs.select("id", "sent_at", "message_id", *cols), "id", ["sent_at", "message_id"])


def index_company_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vector store after upserting the index queue's vectors by website id.

    Writes the new store to ``<out_dir>/vector_store`` (returned from there),
    one metadata record per upserted id to ``<out_dir>/catalog_stage`` and the
    invalid index messages to ``<out_dir>/quarantine``.
    """
    out = job_dir(spark, "index-vectors", out_dir)
    decoded = decoded_once(spark, base_dir, "index", out)
    add_batch(rejected(decoded), f"{out}/quarantine", "index")
    msgs = decoded.where(F.col("reason").isNull()).select(
        website_id(F.col("company_website")).alias("id"), "sent_at", "message_id", F.col("embeddings").alias("vector"), *META_FIELDS
    )
    batch = write(_winners(msgs, ["vector", *META_FIELDS]), f"{out}/batch")
    add_batch(batch.select("id", *META_FIELDS), f"{out}/catalog_stage", "index")
    stored = read_table(spark, base_dir, "index_vectors").select(
        "id", F.col("vector").cast("array<double>").alias("vector"), *[F.col(f"metadata.{c}").alias(c) for c in META_FIELDS]
    )
    return write(upsert(stored, batch, "id"), f"{out}/vector_store")


def catalog_company_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metadata store after upserting the catalog queue's records by id.

    Writes the new store to ``<out_dir>/metadata_store`` (returned from there)
    and the invalid catalog messages to ``<out_dir>/quarantine``.
    """
    out = job_dir(spark, "catalog", out_dir)
    decoded = decoded_once(spark, base_dir, "catalog", out)
    add_batch(rejected(decoded), f"{out}/quarantine", "catalog")
    batch = _winners(decoded.where(F.col("reason").isNull()), META_FIELDS)
    stored = read_table(spark, base_dir, "catalog_rows").select("id", *META_FIELDS)
    return write(upsert(stored, batch, "id"), f"{out}/metadata_store")


def upsert_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metadata store after upserting the metadata carried by index messages.

    The store is kept in ``<out_dir>/metadata_store``, partitioned by id: the first run there starts from the
    stored rows, later ones rewrite only the partitions that change.
    """
    out = job_dir(spark, "upsert-metadata", out_dir)
    batch = _winners(index_messages(spark, base_dir), META_FIELDS)
    stored = read_table(spark, base_dir, "catalog_rows").select("id", *META_FIELDS)
    return upsert_into(f"{out}/metadata_store", stored, batch)


def _scrape_classified(spark: SparkSession, base_dir: str, min_chars: int) -> DataFrame:
    """Each distinct scrape-queue message with its decoded record, page text and ``status``."""
    decoded = decode(distinct_messages(queue_messages(spark, base_dir).where(F.col("queue") == "scrape"))).drop("scraped_text")
    texts = page_texts(spark, base_dir, decoded.select("company_website")).select(
        F.col("url").alias("company_website"), F.col("text").alias("scraped_text")
    )
    joined = decoded.join(texts, "company_website", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("bad_message"))
        .when(F.col("scraped_text").isNull(), F.lit("fetch_failed"))
        .when(F.length("scraped_text") < min_chars, F.lit("too_short"))
        .otherwise(F.lit("scraped"))
    )
    return joined.select("message_id", "queue", "deliveries", "body", "reason", *META_FIELDS, "scraped_text", status.alias("status"))


def scrape_outcomes(spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Per distinct scrape-queue message, what the scrape stage did with it.

    ``status`` is 'bad_message' (with the decoding ``reason``), 'fetch_failed'
    (no stored page with a body for the website), 'too_short' (page text under
    ``min_chars`` code points) or 'scraped'; ``n_chars`` is the text length
    when a page exists. The drop log behind the scrape stage's filter.
    """
    classified = _scrape_classified(spark, base_dir, min_chars)
    return classified.select(
        "message_id", "deliveries", "company_website", "reason",
        F.length("scraped_text").alias("n_chars"), "status",
    )


def scrape_company_pages(
    spark: SparkSession, base_dir: str, min_chars: int = MIN_TEXT_CHARS, out_dir: str | None = None
) -> DataFrame:
    """Scrape-queue companies whose stored page yields at least ``min_chars`` of text.

    Each distinct message is classified once (``<out_dir>/outcomes``: scraped,
    fetch_failed, too_short or bad_message with its reason); invalid messages
    go to ``<out_dir>/quarantine`` and the scraped records to the embed stage
    table ``<out_dir>/embed_stage``, from which they are returned.
    """
    out = job_dir(spark, "scrape", out_dir)
    outcomes = write(_scrape_classified(spark, base_dir, min_chars), f"{out}/outcomes")
    add_batch(rejected(outcomes), f"{out}/quarantine", "scrape")
    scraped = outcomes.where(F.col("status") == "scraped").select("message_id", *META_FIELDS, "scraped_text")
    return write(scraped, f"{out}/embed_stage")
