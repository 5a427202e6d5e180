"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitevec.functions.company import WHITESPACE_CLASS


def collapse_whitespace(text: Column) -> Column:
    """Each run of Unicode whitespace becomes one space; both ends are trimmed."""
    collapsed = F.regexp_replace(text, WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
