"""Vectorised 64-bit hashes of the words of a text, and of runs of words."""

from __future__ import annotations

import numpy as np

ODD = 0x5851F42D4C957F2D
#: Texts are hashed in stretches of about so many bytes, so that memory doesn't follow the longest text.
STRETCH = 1 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = np.ones((2, 1), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64; kept for stretches of usual length."""
    global _powers
    if _powers.shape[1] > n:
        return _powers
    steps = np.array([[ODD], [pow(ODD, -1, 1 << 64)]], dtype=np.uint64)
    size = min(2 * n, 2 * STRETCH) if n < 2 * STRETCH else n
    powers = np.cumprod(np.hstack([np.ones((2, 1), np.uint64), np.repeat(steps, size, axis=1)]), axis=1, dtype=np.uint64)
    if n < 2 * STRETCH:
        _powers = powers
    return powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text in UTF-8."""
    return placed_word_hashes(text)[0]


def _stretches(data: np.ndarray, blank: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a text that end before a blank, or at the end."""
    out, start = [], 0
    while len(data) - start > STRETCH:
        stop = start + STRETCH
        while stop < len(data) and not (found := blank[data[stop : stop + 4096]]).any():
            stop += 4096
        if stop >= len(data):
            break
        stop += int(found.argmax())
        out.append((start, stop))
        start = stop
    return [*out, (start, len(data))]


def placed_word_hashes(text: bytes, blank: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a text in UTF-8, and the bytes at which each word starts and ends.

    ``blank`` says for each byte value whether it separates words.
    """
    data = np.frombuffer(text, np.uint8)
    hashes, starts, ends = [], [], []
    for first, last in _stretches(data, blank):
        part = data[first:last]
        inside = np.concatenate(([False], ~blank[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        power, inverse = _powers_to(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[end] - sums[start]) * inverse[start]))
        starts.append(start + first)
        ends.append(end + first)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def spaced_word_hashes(texts: list[bytes], space: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of many texts in one array, ``space`` zeros after each text, and where each text starts.

    The last start is the end of the array.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    words, places, _ = placed_word_hashes(b"\n".join(texts))
    before = np.concatenate((np.zeros(1, np.int64), np.searchsorted(places, ends)))
    starts = before + space * np.arange(len(before))
    spaced = np.zeros(starts[-1], np.uint64)
    spaced[np.arange(len(words)) + np.repeat(space * np.arange(len(texts)), np.diff(before))] = words
    return spaced, starts


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(ODD) + words[k : k + n]
    return mixed(total)
