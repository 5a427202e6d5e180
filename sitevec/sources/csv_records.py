"""Uploaded CSV files, stored line by line, read back as header-bound records.

Each uploaded file is kept as rows ``(file_id, line_no, line)``.  A record can
span lines when a quoted field holds a line break; that break is deleted and
the record continues on the next line (the behaviour of Python's csv reader on
split lines).  Whether a line starts a record depends on the quote state left
by every line before it in the file, which is a prefix scan.  One upload can
hold a large share of all lines, so the scan never puts a whole file into one
task: lines are grouped into fixed-size blocks, each block is summarised by how
it maps an entering quote state to a leaving one, blocks are combined with a
window over the (small) block table, and the result is joined back by block.

Quote states are booleans ("inside a quoted field").  A line maps the entering
state to the leaving state by one of four functions: constant False, constant
True, identity or negation.  A sequence of such functions collapses to the
value of its last constant, flipped once for every negation after it, which
running sums and "last non-null" windows compute exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines per block of the distributed quote-state scan.
BLOCK_LINES = 1 << 16

#: Lines of a file that are joined to one copy of its header.
HEADER_LINES = 50_000

#: Columns a file's header must name for its records to be ingested.
REQUIRED_COLUMNS = ["company_name", "company_website", "employee_size", "location"]

#: Byte-order mark that may open a file.
BOM = "\ufeff"

# One field as Python's csv module reads it: a quoted field (doubled quotes
# inside, literal text allowed after the closing quote), an unquoted field that
# does not start with a quote, or nothing.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|)'
# A quoted field still open at the end of the line.
_OPEN = r'"[^"]*+(?:""[^"]*+)*+'
# Text inside an open quoted field up to its closing quote.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'

#: Line ends inside quotes when read from the start of a record.
ENDS_OPEN_FROM_START = "^(?:" + _FIELD + ",)*+" + _OPEN + "$"
#: Line ends inside quotes when it starts inside an open quoted field.
ENDS_OPEN_FROM_INSIDE = "^" + _INSIDE + "$|^" + _INSIDE + '"[^,]*+,(?:' + _FIELD + ",)*+" + _OPEN + "$"
#: One field of a complete record, with the separator before it (the record
#: is matched with a separator put in front, so every token is non-empty).
FIELD_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'
#: Parts of a quoted field token: quoted body and literal tail.
QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def _parity(count: Column) -> Column:
    return (count % 2) == 1


def _last_before(col: Column, window) -> Column:
    return F.last(col, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def split_fields(record: Column) -> Column:
    """The fields of one complete CSV record, quotes removed and doubled quotes undone."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_TOKEN), 1)

    def unquote(tok: Column) -> Column:
        body = F.regexp_extract(tok, QUOTED_PARTS, 1)
        tail = F.regexp_extract(tok, QUOTED_PARTS, 2)
        return F.when(tok.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(tok)

    # A record without quotes is a plain comma split; only quoted records need the tokenizer.
    return F.when(~record.contains('"'), F.split(record, ",", -1)).otherwise(F.transform(tokens, unquote))


def line_text(line_no: Column, line: Column) -> Column:
    """The line as the CSV reader sees it: a byte-order mark opening the file is dropped."""
    return F.when(line_no == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)


def line_states(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each line with its entering quote state and the first line of its record.

    Input columns: ``file_id, line_no, line`` (plus any others, kept).  Adds
    ``text`` (the line, byte-order mark removed from line 1), ``in_quote``
    (the line continues a quoted field), ``opens`` (the line, read from its
    entering state, leaves a quoted field open) and ``record_line`` (line_no of
    the record's first line, null for blank lines outside records).
    """
    text = line_text(F.col("line_no"), F.col("line"))
    # Without a quote a line cannot open a quoted field, and a quoted field it
    # continues stays open: only lines holding quotes need the patterns.
    quoted = text.contains('"')
    t0 = F.when(quoted, text.rlike(ENDS_OPEN_FROM_START)).otherwise(F.lit(False))
    t1 = F.when(quoted, text.rlike(ENDS_OPEN_FROM_INSIDE)).otherwise(F.lit(True))
    base = lines.select("*", text.alias("text"), t0.alias("_t0"), t1.alias("_t1"), F.floor(F.col("line_no") / block_lines).alias("_block"))
    base = base.withColumns({"_const": F.col("_t0") == F.col("_t1"), "_neg": (F.col("_t0") & ~F.col("_t1")).cast("int")})

    in_block = Window.partitionBy("file_id", "_block").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_upto = F.sum("_neg").over(upto)
    base = base.withColumns(
        {"_n_before": n_upto - F.col("_neg"), "_w": F.when(F.col("_const"), F.col("_t0") != _parity(n_upto))}
    )
    base = base.withColumn("_w_before", _last_before(F.col("_w"), in_block))
    # Entering state of the line under either entering state of its block.
    base = base.withColumns(
        {
            f"_e_{tag}": F.coalesce(F.col("_w_before"), entry) != _parity(F.col("_n_before"))
            for tag, entry in (("f", F.lit(False)), ("t", F.lit(True)))
        }
    )
    start_f = ~F.col("_e_f") & (F.col("text") != "")
    start_t = ~F.col("_e_t") & (F.col("text") != "")

    blocks = base.groupBy("file_id", "_block").agg(
        F.sum("_neg").alias("_b_neg"),
        F.max_by("_w", F.when(F.col("_const"), F.col("line_no"))).alias("_b_w"),
        F.max(F.when(start_f, F.col("line_no"))).alias("_b_start_f"),
        F.max(F.when(start_t, F.col("line_no"))).alias("_b_start_t"),
    )
    over_blocks = Window.partitionBy("file_id").orderBy("_block")
    b_upto = over_blocks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b_exit_const = F.col("_b_w") != _parity(F.col("_b_neg"))
    b_neg = (F.col("_b_w").isNull() & _parity(F.col("_b_neg"))).cast("int")
    bn = F.sum(b_neg).over(b_upto)
    blocks = blocks.withColumns(
        {"_bn_before": bn - b_neg, "_bw": F.when(F.col("_b_w").isNotNull(), b_exit_const != _parity(bn))}
    )
    entry_state = F.coalesce(_last_before(F.col("_bw"), over_blocks), F.lit(False)) != _parity(F.col("_bn_before"))
    blocks = blocks.withColumn("_entry", entry_state)
    blocks = blocks.select(
        "file_id",
        "_block",
        "_entry",
        _last_before(F.when(F.col("_entry"), F.col("_b_start_t")).otherwise(F.col("_b_start_f")), over_blocks).alias("_prev_start"),
    )

    joined = base.join(blocks, ["file_id", "_block"], "left")
    in_quote = F.when(F.col("_entry"), F.col("_e_t")).otherwise(F.col("_e_f"))
    joined = joined.withColumns({"in_quote": in_quote, "_starts": ~in_quote & (F.col("text") != "")})
    record_start = F.last(F.when(F.col("_starts"), F.col("line_no")), ignorenulls=True).over(upto)
    kept = [c for c in lines.columns] + ["text", "in_quote"]
    return joined.select(
        *kept,
        F.when(F.col("in_quote"), F.col("_t1")).otherwise(F.col("_t0")).alias("opens"),
        F.when(F.col("_starts") | F.col("in_quote"), F.coalesce(record_start, F.col("_prev_start"))).alias("record_line"),
    )


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per CSV record (header included): ``file_id, line_no, n_lines, fields``.

    Single-line records are parsed where they lie; only lines of records that
    span several lines are grouped, by (file, first line), to be joined.
    """
    states = line_states(lines.select("file_id", "line_no", "line"), block_lines)
    in_records = states.where(F.col("record_line").isNotNull())
    single = (
        in_records.where((F.col("line_no") == F.col("record_line")) & ~F.col("opens"))
        .select("file_id", "line_no", F.lit(1).cast("bigint").alias("n_lines"), F.col("text").alias("record"))
    )
    multi = (
        in_records.where((F.col("line_no") != F.col("record_line")) | F.col("opens"))
        .groupBy("file_id", "record_line")
        .agg(
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
            F.count("*").alias("n_lines"),
        )
        .select(
            "file_id",
            F.col("record_line").alias("line_no"),
            "n_lines",
            F.array_join(F.transform("_parts", lambda p: p["text"]), "").alias("record"),
        )
    )
    return single.unionByName(multi).select("file_id", "line_no", "n_lines", split_fields(F.col("record")).alias("fields"))


def file_headers(recs: DataFrame) -> DataFrame:
    """Each file's first record as its header: ``file_id, header_line, last_line, header, missing, header_ok``."""
    headers = recs.groupBy("file_id").agg(
        F.min("line_no").alias("header_line"),
        F.max("line_no").alias("last_line"),
        F.min_by("fields", "line_no").alias("header"),
    )
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda name: ~F.array_contains("header", name))
    return headers.withColumn("missing", missing).withColumn("header_ok", F.size("missing") == 0)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The value under header ``name``; the last column of that name wins, a missing value is ''."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    index = F.size(header) - from_end
    return F.when(from_end > 0, F.coalesce(F.get(fields, index.cast("int")), F.lit(""))).otherwise(F.lit(""))


def bind_records(recs: DataFrame, keep_bad_headers: bool = False) -> DataFrame:
    """Data records of parsed ``recs`` bound by their file's header (see bound_records).

    The header is repeated for every HEADER_LINES lines and joined on file and stretch, so the records of a
    very large file are spread over many tasks.
    """
    stretch = F.floor(F.col("line_no") / HEADER_LINES)
    headers = file_headers(recs).withColumn(
        "_stretch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("last_line") / HEADER_LINES)))
    )
    data = recs.withColumn("_stretch", stretch).join(headers, ["file_id", "_stretch"]).where(F.col("line_no") != F.col("header_line"))
    if not keep_bad_headers:
        data = data.where(F.col("header_ok"))
    return data.select(
        "file_id",
        "line_no",
        "n_lines",
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header"),
        "header_ok",
        *[field_by_name(F.col("header"), F.col("fields"), c).alias(c) for c in REQUIRED_COLUMNS],
    )


def bound_records(lines: DataFrame, block_lines: int = BLOCK_LINES, keep_bad_headers: bool = False) -> DataFrame:
    """Data records bound by their file's header.

    Returns ``file_id, line_no, n_lines, n_fields, n_header, header_ok`` and the
    four raw company fields ('' when empty or missing).  Files whose header
    lacks a required column are dropped unless ``keep_bad_headers``.
    """
    return bind_records(records(lines, block_lines), keep_bad_headers)
