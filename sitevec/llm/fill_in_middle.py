"""Fill-in-the-middle training texts: each text is cut twice and its middle part moved to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm.frames import table, with_python

#: Markers before the prefix, the suffix and the middle; texts that hold one stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and percent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes of a text that one leaf of its tree counts.
BLOCK = 1024
UNITS = ("character", "word")

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class TextCuts:
    """Finds where the k-th unit of a text starts, without decoding the text.

    A Fenwick tree over blocks of BLOCK bytes holds the units and the characters that start in them.
    A unit is a character (code point) or a word with the white space behind it; white space before
    the first word belongs to that word.
    """

    def __init__(self, text: str, unit: str = "character"):
        if unit not in UNITS:
            raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
        self.data = text.encode()
        data = np.frombuffer(self.data, np.uint8)
        self.characters = (data & 0xC0) != 0x80
        self.starts = self.characters
        if unit == "word" and len(data):
            white = _WHITE[data]
            self.starts = ~white & np.concatenate(([True], white[:-1]))
            first = self.starts.argmax()
            self.starts[first], self.starts[0] = False, True
        edges = np.arange(0, len(data), BLOCK)
        counts = [np.add.reduceat(kind, edges, dtype=np.int64) if len(data) else [] for kind in (self.starts, self.characters)]
        sums = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(np.array(counts, np.int64).reshape(2, -1).T, axis=0)))
        node = np.arange(len(sums))
        self.tree = sums - sums[node - (node & -node)]
        self.units, self.length = map(int, sums[-1])

    def after(self, units: int) -> tuple[int, int]:
        """The byte and the character at which the first ``units`` units end."""
        if units >= self.units:
            return len(self.data), self.length
        block, characters, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step, 0] <= units:
                block += step
                units -= int(self.tree[block, 0])
                characters += int(self.tree[block, 1])
        at = block * BLOCK
        inside = int(np.flatnonzero(self.starts[at : at + BLOCK])[units])
        return at + inside, characters + int(self.characters[at : at + inside].sum())


def rearrange(text: str, draws: list[int], unit: str = "character") -> tuple[int, str, int | None, int | None, str]:
    """Units of a text, its form, the characters of its prefix and middle, and the training text.

    ``draws`` are four numbers: two cuts, whether to rearrange, and which part comes first.
    """
    cuts = TextCuts(text, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= REARRANGED:
        return cuts.units, "plain", None, None, text
    low, high = sorted(draw % (cuts.units + 1) for draw in draws[:2])
    (a, chars_a), (b, chars_b) = cuts.after(low), cuts.after(high)
    prefix, middle, suffix = (part.decode() for part in (cuts.data[:a], cuts.data[a:b], cuts.data[b:]))
    if draws[3] % 100 < SUFFIX_FIRST:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return cuts.units, form, chars_a, chars_b - chars_a, output


def draws_of(doc_id: object, seed: int = 1) -> list[int]:
    """Four repeatable 32-bit numbers for a document; a missing id draws like an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def training_texts(docs: DataFrame, unit: str = "character", seed: int = 1) -> DataFrame:
    """Every text in its training form.

    Returns doc_id, n (units of the text), form (``plain``, ``psm``: prefix, suffix, middle, or ``spm``:
    suffix, prefix, middle), prefix_chars and middle_chars (null if plain) and output.  The cuts depend
    on doc_id and ``seed`` alone, so rows that repeat an id are cut alike; a null text counts as empty,
    and other columns are not read.
    """
    docs = with_python(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [rearrange(t or "", draws_of(key, seed), unit) for key, t in zip(batch["key"], batch["text"])]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out = out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("doc_id").cast("string").alias("key"), "text").mapInPandas(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def original_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that a training text was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    second, third = F.when(form == "spm", parts[2]).otherwise(parts[1]), F.when(form == "spm", parts[1]).otherwise(parts[2])
    return F.when(form == "plain", output).otherwise(F.concat(second, parts[3], third))


def document_training_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the training form of every stored document, and of the text restored from it."""
    texts = training_texts(table(spark, base_dir, "documents"))
    return texts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
