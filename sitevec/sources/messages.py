"""Stage-queue messages decoded into typed company records, or set aside with a reason.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type, so a missing key, a JSON null and a value of the wrong type
are told apart without any Python.  Repeated keys keep their last value
(``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys each stage's messages must carry, with their JSON type.
STAGE_KEYS = {
    "scrape": [("company_name", "string"), ("company_website", "string"), ("employee_size", "string"), ("location", "string")],
    "embed": [
        ("company_name", "string"),
        ("company_website", "string"),
        ("employee_size", "string"),
        ("location", "string"),
        ("scraped_text", "string"),
    ],
    "index": [
        ("company_name", "string"),
        ("company_website", "string"),
        ("employee_size", "string"),
        ("location", "string"),
        ("embeddings", "numbers"),
    ],
    "catalog": [
        ("id", "string"),
        ("company_name", "string"),
        ("company_website", "string"),
        ("employee_size", "string"),
        ("location", "string"),
    ],
}

STRING_FIELDS = ["id", "company_name", "company_website", "employee_size", "location", "scraped_text"]

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _json_path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key + "']"


def _value(v: Column, key: str) -> Column:
    return F.try_variant_get(v, _json_path(key), "variant")


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(_value(v, key))


def parsed(messages: DataFrame) -> DataFrame:
    """Adds ``_v``: the body as a VARIANT, null when it is not a JSON object."""
    v = F.try_parse_json(F.col("body"))
    return messages.withColumn("_v", F.when(F.schema_of_variant(v).startswith("OBJECT"), v))


def _type_ok(v: Column, key: str, kind: str) -> Column:
    t = _kind(v, key)
    if kind == "string":
        return t == "STRING"
    # A non-empty JSON array whose elements are all numbers.
    elements = F.try_variant_get(v, _json_path(key), "array<variant>")
    return (
        t.startswith("ARRAY")
        & (F.size(elements) > 0)
        & F.forall(elements, lambda e: F.schema_of_variant(e).rlike("^(" + "|".join(_NUMERIC_PREFIXES) + ")"))
    )


def validity(queue: Column, v: Column) -> Column:
    """Null for a valid message, else 'bad_json', 'missing_key' or 'bad_type'."""
    missing = {}
    badtype = {}
    for stage, keys in STAGE_KEYS.items():
        miss = F.lit(False)
        bad = F.lit(False)
        for key, kind in keys:
            miss = miss | _value(v, key).isNull()
            bad = bad | ~_type_ok(v, key, kind)
        missing[stage] = miss
        badtype[stage] = bad
    reason = F.when(v.isNull(), F.lit("bad_json"))
    for stage in STAGE_KEYS:
        reason = reason.when((queue == stage) & missing[stage], F.lit("missing_key"))
    for stage in STAGE_KEYS:
        reason = reason.when((queue == stage) & badtype[stage], F.lit("bad_type"))
    return reason


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: queue, body, sent_at, first receipt and deliveries.

    Bodies of one message_id are equal, so the aggregation keeps any one; it
    is map-side combined, so a heavily redelivered message costs one row per task.
    """
    return messages.groupBy("message_id").agg(
        F.first("queue").alias("queue"),
        F.first("body").alias("body"),
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max("receive_count").alias("deliveries"),
        F.count("*").alias("log_rows"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when valid) and the typed fields of every known key.

    Typed fields: the five strings (null where the queue lacks them) and
    ``embeddings`` as array<double> (null unless the queue is 'index').
    """
    p = parsed(messages)
    v = F.col("_v")
    reason = F.when(~F.col("queue").isin(list(STAGE_KEYS)), F.lit("bad_queue")).otherwise(validity(F.col("queue"), v))
    out = p.withColumn("reason", reason)
    for key in STRING_FIELDS:
        needed = [stage for stage, keys in STAGE_KEYS.items() if key in dict(keys)]
        out = out.withColumn(
            key,
            F.when(F.col("queue").isin(needed) & F.col("reason").isNull(), F.try_variant_get(v, _json_path(key), "string")),
        )
    out = out.withColumn(
        "embeddings",
        F.when(
            (F.col("queue") == "index") & F.col("reason").isNull(),
            F.try_variant_get(v, "$.embeddings", "array<double>"),
        ),
    )
    return out.drop("_v")


def valid_messages(messages: DataFrame, queue: str | None = None) -> DataFrame:
    """Distinct, valid messages (optionally of one queue) with their typed fields."""
    msgs = messages if queue is None else messages.where(F.col("queue") == queue)
    return decode(distinct_messages(msgs)).where(F.col("reason").isNull())
