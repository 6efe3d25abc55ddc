"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of letters, marks, digits or underscores; case is ignored. All texts of a
batch are laid end to end, so the work per text is a few array operations.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 700_000
SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a group of texts: text index, code point span in its text, 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def groups(*columns: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple]:
    """Consecutive rows of text columns with about ``size`` bytes together.

    Yields the first row's index and a list of texts per column; null becomes an empty text.
    """
    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1).tolist(), len(sizes)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        if low < high:
            yield low, *([t or "" for t in c.slice(low, high - low).to_pylist()] for c in columns)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points laid end to end, and where each text starts (one entry more than texts)."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return points, bounds


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    y = x >> np.uint64(30)
    y ^= x
    y *= np.uint64(0xBF58476D1CE4E5B9)
    y ^= y >> np.uint64(27)
    y *= np.uint64(0x94D049BB133111EB)
    y ^= y >> np.uint64(31)
    return y


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Per code point of the basic plane: a random value of its lower-case form, 0 for a separator."""
    folded = np.zeros(65536, dtype=np.uint64)
    for point in range(65536):
        char = chr(point)
        if char == "_" or unicodedata.category(char)[0] in "LMN":
            folded[point] = ord(char.lower()[0]) + 1
    return np.where(folded > 0, mixed(folded * _MULTIPLIER) | np.uint64(1), np.uint64(0))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER | np.uint64(1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split_words(texts: list[str]) -> Words:
    """Every word of every text, in order."""
    points, bounds = code_points(texts)
    symbols = _symbols()[np.minimum(points, 65535)]
    beyond = np.flatnonzero(points > 65535)  # all of these count as letters
    symbols[beyond] = mixed((points[beyond].astype(np.uint64) + np.uint64(1)) * _MULTIPLIER) | np.uint64(1)
    inside = np.zeros(len(points) + 1, dtype=bool)
    inside[1:] = symbols != 0
    before = np.zeros(len(points) + 1, dtype=bool)
    before[1:-1] = inside[1:-1]
    before[bounds[:-1]] = False  # a word never reaches over the end of a text
    starts = np.flatnonzero(inside[1:] & ~before[:-1]) if len(points) else np.zeros(0, np.int64)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    index = np.flatnonzero(inside[1:])
    first = np.searchsorted(index, starts)
    lengths = np.diff(np.append(first, len(index)))
    place = np.arange(len(index)) - np.repeat(first, lengths)
    size = 1 << int(max(place.max(), 63)).bit_length()
    hashes = mixed(np.add.reduceat(symbols[index] * _powers(size)[place], first))
    text = np.searchsorted(bounds, starts, side="right") - 1
    return Words(text, starts - bounds[text], starts + lengths - bounds[text], hashes)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(first word's index, hash) of every run of ``size`` words inside one text.

    A text of fewer words has one shingle, made of all its words.
    """
    n = len(words.text)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words.hash.copy()
    whole = np.ones(n, dtype=bool)
    for j, power in enumerate(_powers(64)[1:size], start=1):
        same, left = np.zeros(n, dtype=bool), max(n - j, 0)
        same[:left] = words.text[j:] == words.text[:left]
        moved = np.zeros(n, dtype=np.uint64)
        moved[:left] = words.hash[j:] * power
        total += np.where(same, moved, np.uint64(0))
        whole = same
    opens = np.ones(n, dtype=bool)
    opens[1:] = words.text[1:] != words.text[:-1]
    count = np.diff(np.append(np.flatnonzero(opens), n))
    short = np.zeros(n, dtype=bool)
    short[np.flatnonzero(opens)[count < size]] = True
    keep = np.flatnonzero(whole | short) if size > 1 else np.arange(n)
    return keep, mixed(total[keep])
