"""Byte-level BPE by speculation: longest matches are proposed, checked pair by pair, and rarely redone."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm.frames import table, with_python

#: How byte-level vocabularies cut text into words before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose tokens a task gathers before it forgets those that it has not met since the last such time.
REMEMBERED = 100_000
BATCH_CHARS = 2_000_000
NEVER = np.iinfo(np.int64).max


class Recent:
    """What was found for words, in two generations; words still in use move on to the new one."""

    def __init__(self) -> None:
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` for which nothing is remembered; the others can be read from ``now`` afterwards."""
        if len(self.now) > REMEMBERED:
            self.now, self.before = {}, self.now
        missing = words.difference(self.now)
        before = self.before
        self.now.update((w, before[w]) for w in missing if w in before)
        return missing.difference(before)


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer file (``tokenizers`` JSON format)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        model = spec["model"]
        size = max([*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes = [b""] * size
        for word, number in model["vocab"].items():
            self.bytes[number] = bytes(letters[c] for c in word)
        self.number = {b: i for i, b in enumerate(self.bytes) if b}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, number in self.special.items():
            self.bytes[number] = content.encode()
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: length of the longest token by its first four bytes
        self.reach: dict[bytes, int] = {}
        for token in sorted(self.number, key=len):
            if len(token) > 3:
                self.reach[token[:4]] = len(token)
        #: rank of each merge, its halves by the token made, and the token by its halves
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        merges = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = model["vocab"][a], model["vocab"][b], model["vocab"][a + b]
            merges.append((a * size + b, rank, made))
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        self.size = size
        table_ = np.array(sorted(merges), dtype=np.int64).reshape(-1, 3)
        self.pair_keys = np.append(table_[:, 0], NEVER)
        self.pair_ranks = np.append(table_[:, 1], NEVER)
        self.made = np.array([made for _, _, made in merges], dtype=np.int64)
        self.single = np.array([self.number[bytes([b])] for b in range(256)], dtype=np.int64)
        #: tokens that merging their own bytes does not give; a proposal that uses one is never accepted
        alone = self.merged(list(self.number))
        self.unreachable = [i for i, tokens in zip(self.number.values(), alone) if len(tokens) != 1]
        self.words, self.chunks = Recent(), Recent()

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact merging of many words at once: in each, join the pair of lowest rank until none is left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_tokens, done_words = [], []
        while len(tokens):
            rank = self.ranks(tokens[:-1], tokens[1:])
            rank[word[:-1] != word[1:]] = NEVER
            least = np.full(len(words), NEVER)
            np.minimum.at(least, word[:-1], rank)
            joins = np.flatnonzero((rank == least[word[:-1]]) & (rank != NEVER))
            # of joins that overlap, the first, third and so on take place
            run = np.concatenate(([True], np.diff(joins) > 1))[: len(joins)]
            joins = joins[(joins - joins[run][np.cumsum(run) - 1]) % 2 == 0]
            tokens[joins] = self.made[rank[joins]]
            stays = np.ones(len(tokens), dtype=bool)
            stays[joins + 1] = False
            tokens, word = tokens[stays], word[stays]
            over = least[word] == NEVER
            done_tokens.append(tokens[over])
            done_words.append(word[over])
            tokens, word = tokens[~over], word[~over]
        if not done_words:
            return [np.zeros(0, np.int64) for _ in words]
        flat, owner = np.concatenate(done_tokens), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return np.split(flat[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, NEVER where there is none."""
        key = a * self.size + b
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def propose(self, data: bytes) -> list[int]:
        """Cut a word greedily into the longest tokens."""
        if (whole := self.number.get(data)) is not None:
            return [whole]
        tokens, start, end = [], 0, len(data)
        number_of, reach = self.number.get, self.reach.get
        while start < end:
            stop = min(end, start + reach(data[start : start + 4], 3))
            while (number := number_of(data[start:stop])) is None:
                stop -= 1
            tokens.append(number)
            start = stop
        return tokens

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether merging their joined bytes gives back these two tokens.

        The merges that built the pair are undone, latest first; at every stage a merge across the
        border that ranks before the one just undone would have been made instead.
        """
        good = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        # merges across the border that rank below this bound would have come first
        bound = np.full(len(a), NEVER)
        while len(live):
            bad = self.ranks(a, b) < bound
            good[live[bad]] = False
            undo_a = self.rank[a] >= self.rank[b]
            latest = np.where(undo_a, self.rank[a], self.rank[b])
            more = ~bad & (latest >= 0)
            live, undo_a, latest = live[more], undo_a[more], latest[more]
            a, b = a[more], b[more]
            # a merge on the left of the border comes first among equals, one on the right comes after
            bound = np.where(undo_a, latest, latest + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of new words: propose, check all pairs at once, merge exactly where a pair fails."""
        data = [w.encode() for w in words]
        proposed = [self.propose(d) for d in data]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[1:] == owner[:-1]
        fits = self.compatible(flat[:-1][inner], flat[1:][inner])
        failed = np.unique(np.append(owner[1:][inner][~fits], owner[np.isin(flat, self.unreachable)]))
        for i, tokens in zip(failed.tolist(), self.merged([data[i] for i in failed.tolist()])):
            proposed[i] = tokens.tolist()
        self.words.now.update(zip(words, (array("I", tokens).tobytes() for tokens in proposed)))

    def forget(self) -> None:
        """Drop what is remembered for words; Python workers outlive their tasks."""
        self.words, self.chunks = Recent(), Recent()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers.

        A single space between other characters always starts a piece, so what stands between such
        spaces is encoded once and remembered.  Texts with other runs of white space at a space, or
        with a special token, are cut as a whole.
        """
        plain, cut = {}, {}
        for i, text in enumerate(texts):
            first, *rest = text.split(" ")
            if first != first.strip() or not first or any(content in text for content in self.special):
                cut[i] = self.pieces(text)
            else:
                plain[i], cut[i] = rest, PIECES.findall(first)
        new = {c: PIECES.findall(" " + c) for c in self.chunks.unknown(set().union(*plain.values()))}
        bare = {c for c in new if not c or c != c.strip()}
        if bare:
            for i in [i for i, chunks in plain.items() if not bare.isdisjoint(chunks)]:
                del plain[i]
                cut[i] = PIECES.findall(texts[i])
        missing = self.words.unknown(set().union(*new.values(), *cut.values()))
        self.words.now.update((content, array("I", [number]).tobytes()) for content, number in self.special.items())
        if missing := missing.difference(self.special):
            self.learn(list(missing))
        word = self.words.now.__getitem__
        self.chunks.now.update((c, b"".join(map(word, pieces))) for c, pieces in new.items() if c not in bare)
        chunk = self.chunks.now.__getitem__
        return [b"".join([*map(word, cut[i]), *map(chunk, plain.get(i, ()))]) for i in range(len(texts))]

    def pieces(self, text: str) -> list[str]:
        """Cut a text into the words that are merged on their own, and special tokens."""
        if not any(content in text for content in self.special):
            return PIECES.findall(text)
        found = []
        for part in self.cut_special.split(text):
            found += [part] if part in self.special else PIECES.findall(part)
        return found

    def decode(self, ids: bytes) -> str:
        """The text that token ids stand for; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_LOADED: dict[str, ByteBpe] = {}


def _shipped(name: str) -> ByteBpe:
    if name not in _LOADED:
        _LOADED[name] = ByteBpe(SparkFiles.get(name))
    return _LOADED[name]


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, its token ids as ``ids`` (binary, four bytes each) and the text decoded from them.

    ``vocabulary`` is the path of a byte-level BPE file on the driver; Spark copies it to every executor.
    Whole texts are encoded; a null text counts as empty and gives no tokens.
    """
    docs = with_python(docs)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _shipped(name)
        try:
            for batch in batches:
                texts = batch["text"].fillna("")
                group = texts.str.len().cumsum() // BATCH_CHARS
                for _, some in texts.groupby(group):
                    ids = bpe.encode(list(some))
                    yield pd.DataFrame(
                        {"doc_id": batch["doc_id"].loc[some.index].array, "ids": ids, "decoded": [bpe.decode(i) for i in ids]}
                    )
        finally:
            bpe.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids binary, decoded string")


def digests(tokens: DataFrame) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the decoded text, of each encoded document."""
    return tokens.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the tokens of every stored document; rows with a repeated id keep a row each."""
    return digests(encoded(table(spark, base_dir, "documents"), default_vocabulary()))
