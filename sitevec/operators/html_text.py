"""Visible text of HTML pages, extracted on the executors.

The text is what an HTML5 parser puts in text nodes: comments, the doctype,
processing instructions and the contents of script, style and template are
left out; title, navigation and footer text stay.  Text nodes are joined with
one space and character references are decoded (legacy names without ';'
included).  Whitespace is collapsed afterwards in the JVM.

Parsing runs in a pandas UDF on Python's standard HTML tokenizer, extended
with the HTML5 raw-text (xmp, iframe, noembed, noframes) and escapable
raw-text (title, textarea) elements, whose contents are text, not markup.
"""

from __future__ import annotations

import html
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitevec.functions.text import collapse_whitespace
from sitevec.session import ship_package

#: Elements whose contents are never markup.
RAW_TEXT_ELEMENTS = ("script", "style", "xmp", "iframe", "noembed", "noframes", "title", "textarea")
#: Elements whose contents are not part of the page text.
HIDDEN_ELEMENTS = ("script", "style")
#: Raw-text elements in which character references are still decoded.
ESCAPABLE_ELEMENTS = ("title", "textarea")
#: Elements without contents or end tag.
VOID_ELEMENTS = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")
#: Elements inside which '/>' closes an element.
FOREIGN_ELEMENTS = ("svg", "math")


class _PageText(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.CDATA_CONTENT_ELEMENTS = RAW_TEXT_ELEMENTS
        self.nodes: list[str] = []
        self._run: list[str] = []
        self._raw: str | None = None
        self._open: Counter[str] = Counter()

    def _flush(self) -> None:
        if self._run:
            self.nodes.append("".join(self._run))
            self._run = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag not in VOID_ELEMENTS:
            self._open[tag] += 1
        self._raw = tag if tag in RAW_TEXT_ELEMENTS else None

    def handle_startendtag(self, tag, attrs):
        """Outside of svg and math, '/>' does not close an element."""
        if any(self._open[t] for t in FOREIGN_ELEMENTS) or tag in FOREIGN_ELEMENTS:
            self._flush()
            return
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        """An end tag without an open element is ignored; those of body and html leave the body open."""
        self._raw = None
        if self._open[tag] and tag not in ("body", "html"):
            self._open[tag] -= 1
            self._flush()
        elif tag in ("p", "br"):
            self._flush()

    def handle_data(self, data):
        if self._open["template"] or self._raw in HIDDEN_ELEMENTS:
            return
        if self._raw in ESCAPABLE_ELEMENTS:
            data = html.unescape(data)
        self._run.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def page_text(markup: str | None) -> str | None:
    """Text nodes of one page joined by single spaces (whitespace not yet collapsed)."""
    if markup is None:
        return None
    parser = _PageText()
    parser.feed(markup)
    parser.close()
    parser._flush()
    return " ".join(parser.nodes)


@F.pandas_udf(T.StringType())
def _page_text_udf(pages: pd.Series) -> pd.Series:
    return pages.map(page_text)


def html_to_text(markup: Column) -> Column:
    """Visible page text with whitespace runs collapsed to one space and ends trimmed."""
    ship_package()
    return collapse_whitespace(_page_text_udf(markup))


#: Markup removed by the JVM fast path: comments, script and style bodies, and tags.
FAST_MARKUP = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<template\b.*?</template\s*>"
    r"|<[a-z/!?](?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>"
)

#: Character references the JVM fast path decodes, with their text; '&amp' last, with or without ';'.
FAST_ENTITIES = [("&nbsp;", "\u00a0"), ("&copy;", "\u00a9"), ("&middot;", "\u00b7"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">")]


def html_to_text_fast(markup: Column) -> Column:
    """JVM-only approximation of html_to_text for well-formed pages (no Python worker).

    Quoted attribute values may hold '>'.  Wrong for raw-text elements other
    than script and style, nested templates and references other than the
    listed ones; use html_to_text where those matter.
    """
    text = F.regexp_replace(markup, FAST_MARKUP, " ")
    for ref, value in FAST_ENTITIES:
        text = F.replace(text, F.lit(ref), F.lit(value))
    text = F.regexp_replace(text, "&amp;?", "&")
    return collapse_whitespace(text)


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over at least the cluster's parallelism before per-row Python work.

    Stored tables may arrive as one large row group (one task), and adaptive
    execution coalesces small shuffles by bytes, which would leave costly
    Python work on one core.  An explicit partition count is kept as given; rows go by a
    hash of the key, since a shuffle by the key itself is left out after a join on it.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    target = max(min_partitions or 0, shuffle, spark.sparkContext.defaultParallelism * 2)
    return df.repartition(target, F.xxhash64(key))
