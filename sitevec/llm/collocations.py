"""Phrases whose words occur together more often than chance: frequent phrases first, then their scores."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitevec.llm import hash_filter
from sitevec.llm.frames import parts, table, with_python
from sitevec.llm.word_hashes import ODD, mixed, placed_word_hashes
from sitevec.operators.stage_tables import saved

#: Occurrences that make a phrase frequent, its most words, and the phrases reported for each language.
LEAST_COUNT, LONGEST, REPORTED = 100, 5, 2000
#: A phrase is dropped if a longer one around it has this percent of its occurrences.
CONTAINED_PERCENT = 100
#: Sizes of phrases that are counted in one pass over the texts; each pass knows the frequent phrases of those before.
PASSES = [(1, 1), (2, 2), (3, LONGEST)]
#: Words that a task counts phrases of at once, about: the more there are, the fewer counts are handed on.  A task
#: takes up to MOST_MINED, so that one of usual size leaves no small rest.
MINED, MOST_MINED = 4_000_000, 6_000_000
#: Bytes of text that a task turns into words at once, to mine them and to count candidates.
READ, COUNTED = 2 << 20, 8 << 20
#: Words that a task counts candidates in, about.  Every task hands on nearly all frequent phrases, so their number must not
#: follow that of the input's parts.
CANDIDATE_WORDS = 32_000_000
#: Phrases hashed at once, and different phrases that a task counts before it hands them on.
SLICE, HELD = 1 << 20, 500_000
UNKNOWN = "und"

#: Blanks separate words; stops separate the pieces that no phrase crosses.
_STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _STOPS | np.isin(np.arange(256), list(b" \t"))


class Words:
    """The words of some texts of one language, and the phrases that they form."""

    def __init__(self, texts: list[bytes], lang: str = UNKNOWN):
        self.data = b"\n".join(texts).lower()
        words, self.starts, self.ends = placed_word_hashes(self.data, _BETWEEN)
        self.words = mixed(words + np.uint64(zlib.crc32(lang.encode())))  # a phrase has another hash in each language
        stops = np.cumsum(_STOPS[np.frombuffer(self.data, np.uint8)], dtype=np.int32)
        self.piece = stops[self.starts] if len(stops) else stops

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        """The words of several parts, without their texts."""
        both = cls([])
        pieces = np.cumsum([0] + [p.piece[-1] + 1 if len(p.piece) else 0 for p in parts], dtype=np.int32)
        both.words = np.concatenate([p.words for p in parts])
        both.piece = np.concatenate([p.piece + n for p, n in zip(parts, pieces)])
        return both

    def phrases(self, size: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the phrases of ``size`` words; ``alive`` marks where both shorter parts are."""
        at = np.flatnonzero(alive[: max(0, len(self.words) - size + 1)]).astype(np.uint32)
        if size > 1:
            at = at[alive[at + 1] & (self.piece[at] == self.piece[at + (size - 1)])]
        phrase = np.empty(len(at), np.uint64)
        for start in range(0, len(at), SLICE):
            here = at[start : start + SLICE]
            total = np.full(len(here), size, np.uint64)
            for k in range(size):
                total = total * np.uint64(ODD) + self.words[here + k]
            phrase[start : start + SLICE] = mixed(total)
        return at, phrase

    def frequent(
        self, least: int, sizes: tuple[int, int] = (1, LONGEST), known: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and counts of all phrases that occur ``least`` times here; their parts do, too.

        Only phrases of ``sizes`` words (first and last) are counted; of shorter ones the filter ``known`` says which are frequent.
        """
        hashes, counts, alive = [], [], np.ones(len(self.words) + 1, bool)
        for size in range(1, sizes[1] + 1):
            at, phrase = self.phrases(size, alive)
            alive = np.zeros(len(self.words) + 1, bool)
            if size < sizes[0]:
                alive[at[hash_filter.passes(known, phrase)]] = True
                continue
            frequent = [_repeated(phrase[phrase >> np.uint64(61) == part], least) for part in range(8)]
            found, count = (np.concatenate(column) for column in zip(*frequent))
            hashes.append(found)
            counts.append(count)
            for start in range(0, len(at) if len(found) else 0, SLICE):
                some = phrase[start : start + SLICE]
                often = least <= 1 or found[np.searchsorted(found, some).clip(max=len(found) - 1)] == some
                alive[at[start : start + SLICE][often]] = True
        return np.concatenate(hashes), np.concatenate(counts)

    def counted(self, known: np.ndarray) -> Iterator[tuple[str, int]]:
        """Each phrase that the filter ``known`` passes, in plain text, with its count here."""
        alive = np.ones(len(self.words) + 1, bool)
        for size in range(1, LONGEST + 1):
            at, phrase = self.phrases(size, alive)
            passed = hash_filter.passes(known, phrase)
            at, phrase = at[passed], phrase[passed]
            alive = np.zeros(len(self.words) + 1, bool)
            alive[at] = True
            _, first, count = np.unique(phrase, return_index=True, return_counts=True)
            for start, end, n in zip(self.starts[at[first]], self.ends[at[first] + (size - 1)], count):
                yield b" ".join(self.data[start:end].split()).decode(), int(n)


def _repeated(phrase: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes found ``least`` times or more, in order, and how often."""
    phrase.sort()
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(phrase)), bool), phrase[1:] != phrase[:-1])))
    count = np.diff(np.append(first, len(phrase)))
    return phrase[first[count >= least]], count[count >= least]


def _parts(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[str, Words]]:
    """The texts of a task by language, in parts of about ``most`` bytes."""
    held, size = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            data = text.encode()
            held[lang].append(data)
            size[lang] += len(data) + 1
            if size[lang] > most or sum(size.values()) > 3 * most:
                largest = max(size, key=size.get)
                del size[largest]
                yield largest, Words(held.pop(largest), largest)
    for lang in list(held):
        yield lang, Words(held.pop(lang), lang)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of a task by language; a task has one shard of each, or several if it has over MOST_MINED words."""
    held, size = defaultdict(list), 0
    for lang, part in _parts(batches, READ):
        part.data = part.starts = part.ends = None
        held[lang].append(part)
        size += len(part.words)
        if size > MOST_MINED:
            yield from _joined(held)
            size = 0
    yield from _joined(held)


def _joined(held: dict[str, list[Words]]) -> Iterator[tuple[str, Words]]:
    """The shard of each language, taken out of ``held``."""
    for lang in list(held):
        yield lang, Words.joined(held.pop(lang))


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN)).alias("lang")
    return with_python(docs).where("text is not null").select(lang, "text")


def word_totals(docs: DataFrame) -> DataFrame:
    """Words of every language (lang, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = defaultdict(int)
            for lang, text in zip(batch["lang"], batch["text"]):
                between = _BETWEEN[np.frombuffer(text.encode(), np.uint8)]
                totals[lang] += int((between[:-1] & ~between[1:]).sum()) + int(len(between) and not between[0])
            yield pd.DataFrame({"lang": list(totals), "n": list(totals.values())})

    return saved(_texts(docs).mapInPandas(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")))


def frequent_hashes(docs: DataFrame, totals: DataFrame, least: int) -> np.ndarray:
    """A filter that knows all phrases with ``least`` occurrences or more.

    Phrases are counted by their hashes in one pass for each of PASSES.  A phrase can only be
    frequent if its parts are, so each pass counts just those made of what the passes before have found.
    """
    spark = docs.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, parts(totals.agg(F.sum("n")).first()[0] or 0, MINED))
    found, known = None, None
    for sizes in PASSES:
        shared = spark.sparkContext.broadcast(known)

        def count(batches: Iterator[pd.DataFrame], sizes=sizes, shared=shared) -> Iterator[pd.DataFrame]:
            for _, shard in _shards(batches):
                phrase, n = shard.frequent(1, sizes, shared.value)
                for start in range(0, len(phrase), SLICE):
                    part = slice(start, start + SLICE)
                    yield pd.DataFrame({"phrase": phrase[part].view(np.int64), "n": n[part]})

        counts = _texts(docs).coalesce(tasks).mapInPandas(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
        often = saved(counts.where(F.col("n") >= least).select("phrase"))
        found = often if found is None else found.unionByName(often)
        known = hash_filter.build(found, "phrase")
    return known


def candidate_counts(docs: DataFrame, totals: DataFrame, known: np.ndarray) -> DataFrame:
    """Each task's counts of the phrases that the filter ``known`` passes: lang, phrase, f."""
    context = docs.sparkSession.sparkContext
    cores, known = context.defaultParallelism, context.broadcast(known)
    tasks = cores * parts(totals.agg(F.sum("n")).first()[0] or 0, cores * CANDIDATE_WORDS)

    def counted(held: dict[tuple[str, str], int]) -> pd.DataFrame:
        return pd.DataFrame([(*key, n) for key, n in held.items()], columns=["lang", "phrase", "f"]).astype({"f": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(int)
        for lang, words in _parts(batches, COUNTED):
            for phrase, n in words.counted(known.value):
                held[lang, phrase] += n
            if len(held) > HELD:
                yield counted(held)
                held.clear()
        yield counted(held)

    return _texts(docs).coalesce(tasks).mapInPandas(count, "lang string, phrase string, f long")


def frequent_phrases(docs: DataFrame, totals: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases of up to LONGEST words with ``least`` occurrences or more: lang, phrase, n_words, f."""
    counts = candidate_counts(docs, totals, frequent_hashes(docs, totals, least)).groupBy("lang", "phrase")
    size = (F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1).alias("n_words")
    return counts.agg(F.sum("f").alias("f")).where(F.col("f") >= least).select("lang", "phrase", size, "f")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    ASCII capitals count as small letters.  Phrases have 2 to LONGEST words within a piece of text (up to a
    stop or a line's end).  The score of a phrase with ``a`` occurrences, cut into parts with ``l`` and
    ``r`` occurrences, is floor(1000 * a * n / (l * r)) for the ``n`` words of the language; its
    lowest-scoring cut counts, the first of equal ones.  Phrases inside a longer one that is as frequent
    are dropped.  A null text counts as empty, a null lang as UNKNOWN; repeated rows count each time, and
    other columns are not read.  Languages should be thousands at most.  Returns lang, rank, phrase, a, l, r, n, score.
    """
    totals = word_totals(docs)
    found = saved(frequent_phrases(docs, totals, least))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    longer = found.where("n_words > 2").select("lang", "f", words.alias("words"), "n_words")
    inside = F.explode(F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1)))
    around = longer.select("lang", inside.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = (
        found.where("n_words > 1")
        .join(around, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("around") < CONTAINED_PERCENT * F.col("f"), F.lit(True)))
    )
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), "n_words").withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words")).alias("right"))
    counts = found.select("lang", "phrase", "f")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(1000 * cast(a as decimal(15,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = (
        cuts.join(F.broadcast(totals), "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language in the stored documents."""
    return collocations(table(spark, base_dir, "documents"))
