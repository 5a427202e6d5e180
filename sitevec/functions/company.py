"""Cleaning rules for uploaded company fields, as Spark column expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The employee-size labels that pass through unchanged.
SIZE_LABELS = ["1-10", "11-50", "51-200", "201-500", "500+"]

#: Upper bounds (inclusive) of the first four labels; anything larger is "500+".
SIZE_BOUNDS = [(10, "1-10"), (50, "11-50"), (200, "51-200"), (500, "201-500")]

#: Prefix every canonical website starts with.
WEBSITE_PREFIX = "https://www."

#: Host part of a raw website: one optional http(s) scheme and one optional
#: "www." are skipped (case-sensitive), and the host runs to the first "/".
WEBSITE_HOST = r"^(?:https?://)?(?:www\.)?([^/]*)"

#: Python's str.split() whitespace: Java's Unicode \s plus U+001C..U+001F.
WHITESPACE_CLASS = r"(?U)[\s\x1c-\x1f]"

#: An integer as Python's int() reads it: optional surrounding whitespace, an
#: optional sign, decimal digits of any script, single underscores between digits.
INTEGER_TEXT = r"(?U)^[\s\x1c-\x1f]*[+-]?\d+(?:_\d+)*[\s\x1c-\x1f]*$"


@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """All Unicode decimal digits and their ASCII values, built from the Unicode database."""
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    digits = [d for d in digits if not ("0" <= d <= "9")]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def normalize_website(raw: Column) -> Column:
    """Canonical website: prefix + host of the raw value, untrimmed and case kept."""
    return F.concat(F.lit(WEBSITE_PREFIX), F.regexp_extract(raw, WEBSITE_HOST, 1))


def website_host(website: Column) -> Column:
    """The host part of a canonical website (the text after the prefix)."""
    return F.substring(website, len(WEBSITE_PREFIX) + 1, 1 << 30)


def bucket_employee_size(raw: Column) -> Column:
    """Size label for a raw employee size: labels kept, integers bucketed, else NA."""
    non_ascii, ascii_values = _decimal_digits()
    compact = F.translate(F.regexp_replace(raw, r"(?U)[\s\x1c-\x1f_]", ""), non_ascii, ascii_values)
    negative = compact.startswith("-")
    magnitude = F.regexp_replace(compact, r"^[+-]?0*", "")
    small = F.when(F.length(magnitude) == 0, F.lit(0)).otherwise(
        F.when(F.length(magnitude) <= 3, magnitude.cast("int"))
    )
    bucket = F.when(negative, F.lit("1-10"))
    for bound, label in SIZE_BOUNDS:
        bucket = bucket.when(small <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit("500+"))
    return (
        F.when(raw.isin(SIZE_LABELS), raw)
        .when(F.coalesce(raw.rlike(INTEGER_TEXT), F.lit(False)), bucket)
        .otherwise(F.lit("NA"))
    )


def default_location(raw: Column) -> Column:
    """Empty or missing location becomes NA; everything else is kept byte for byte."""
    return F.coalesce(F.nullif(raw, F.lit("")), F.lit("NA"))


def website_id(website: Column) -> Column:
    """Store identity: lower-case hex SHA-256 of the website's UTF-8 bytes."""
    return F.sha2(website, 256)
