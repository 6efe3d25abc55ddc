"""Sampled subword segmentations without replacement, for subword regularisation.

All ways to cut a text into vocabulary pieces form a lattice. Each piece has a probability by
its rank in the vocabulary (Zipf's law). Adding Gumbel noise to the log probability of every
segmentation and taking the largest values draws distinct segmentations in proportion to
their probability. The noise is drawn top-down: a set of segmentations carries the largest
noisy value in it, known from its exact total probability. A best-first search takes the set
with the largest value, draws the segmentation that has it, and splits the rest of the set by
the step at which it branches off, so the winners are reached without listing the others.

Many texts are searched at once: their characters are laid end to end, and every step of the
search is a few array operations over all of them. Words that occur more than once share
their part of the lattice.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from convoflow.llm.shingles import code_points, groups, mixed

SAMPLES = 3
# Exponent of the rank in a piece's probability: larger values favour frequent pieces.
SHARPNESS = 1.0
SPACE = "▁"
# Texts are searched in groups of about this many bytes, which bounds a task's memory.
SEARCH_BYTES = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _waits(draws: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers, each made from its 64-bit value."""
    waits = (mixed(draws) >> np.uint64(11)).view(np.int64).astype(np.float64)
    waits += 0.5
    waits *= 2.0**-53
    np.log(waits, out=waits)
    return np.negative(waits, out=waits)


def _before(counts: np.ndarray) -> np.ndarray:
    """Sum of all earlier entries."""
    return np.cumsum(counts) - counts


def _numbered(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number per stretch of characters, the same for equal ones, and whether it is new there."""
    bounds = np.append(starts, len(points)) * points.itemsize
    stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(points)])
    number = stretches.dictionary_encode().indices.to_numpy()
    return number, np.diff(np.maximum.accumulate(number), prepend=-1) > 0


def _least(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` smallest values of each owner are (and values equal to them); owners are in order."""
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    sizes = np.diff(np.append(heads, len(owner)))
    values, found = values.copy(), [np.zeros(0, dtype=np.int64)]
    for _ in range(count if len(owner) else 0):
        hit = np.flatnonzero((values == np.repeat(np.minimum.reduceat(values, heads), sizes)) & (values < np.inf))
        values[hit] = np.inf
        found.append(hit)
    return np.concatenate(found)


class Lattice(NamedTuple):
    """Pieces that fit at each character; a character's pieces have consecutive numbers."""

    first: np.ndarray  # per character: its first piece's number
    count: np.ndarray  # and how many it has
    opens: np.ndarray  # whether no piece reaches over its start, so that cuts before and after are independent
    symbol: np.ndarray  # per piece: its place in the vocabulary
    onward: np.ndarray  # the characters from its start to its end, or 0 if the character there opens
    share: np.ndarray  # its log probability, given that a segmentation cuts at its start
    chance: np.ndarray  # the same as a probability


class Drawn(NamedTuple):
    """The k-th segmentations of those texts that have as many."""

    text: np.ndarray
    ids: pa.ListArray
    log_prob: np.ndarray
    inclusion: np.ndarray


class Segmenter:
    """Samples segmentations over the pieces of a SentencePiece model with byte fallback."""

    def __init__(self, model_path: str, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_path)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = np.array(usable, dtype=np.int32)
        weights = -sharpness * np.log(np.arange(len(usable)) + 2.7)
        self.weights = weights - np.logaddexp.reduce(weights)
        self.byte, self.rare = model.piece_to_id("<0x00>"), self.weights.min() - 1.0
        pieces = [model.id_to_piece(i) for i in usable]
        self.spaced = any(SPACE in piece.lstrip(SPACE) for piece in pieces)  # whether pieces go on into the next word
        alphabet = {char: code for code, char in enumerate(sorted(set("".join(pieces))), 1)}
        self.codes = np.zeros(0x110000, dtype=np.int64)
        self.codes[list(map(ord, alphabet))] = list(alphabet.values())
        # A tree of characters in one row of slots: the child of a node is at the node's base plus the character's
        # code, if that slot has the node as its parent. The root is slot 0.
        children = defaultdict(set)
        for piece in pieces:
            for end, char in enumerate(piece):
                children[piece[:end]].add(char)
        slots, parents, bases, base = {"": 0}, {0: -1}, {}, 0
        for start in sorted(children, key=lambda start: (len(start), -len(children[start]), start)):
            codes = [alphabet[char] for char in children[start]]
            while any(base + code in parents for code in codes):
                base += 1
            bases[slots[start]] = base
            parents |= dict.fromkeys((base + code for code in codes), slots[start])
            slots |= {start + char: base + alphabet[char] for char in children[start]}
        self.parent, self.base, self.complete = np.full((3, base + len(alphabet) + 1), [[-1], [0], [-1]])
        self.parent[list(parents)] = list(parents.values())
        self.base[list(bases)] = list(bases.values())
        self.complete[[slots[piece] for piece in pieces]] = np.arange(len(pieces))

    def _fitting(self, points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """(characters, length, symbols) of the pieces of each length that begin there.

        A character that is no piece is written as its bytes; its symbol follows those of the vocabulary.
        """
        codes = np.append(self.codes[points], 0)
        at, slot, length = np.arange(len(points)), codes[:-1] + self.base[0], 1
        going = self.parent[slot] == 0
        alone = len(self.ids) + points.astype(np.int64)
        codes[starts] = 0  # no piece goes on into the next stretch
        while True:
            going = np.flatnonzero(going)
            at, slot = at[going], slot[going]
            symbol = self.complete[slot]
            hit = np.flatnonzero(symbol >= 0)
            if length == 1:
                alone[at[hit]] = symbol[hit]
                yield np.arange(len(points)), 1, alone
            else:
                yield at[hit], length, symbol[hit]
            if not len(at):
                return
            below = self.base[slot] + codes[at + length]
            going = self.parent[below] == slot
            slot, length = below, length + 1

    def _bytes(self, symbol: np.ndarray) -> np.ndarray:
        """Number of ids of each symbol."""
        point = symbol - len(self.ids)
        return 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)

    def _spelled(self, symbol: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids of all symbols, one after the other; ``size`` is the number of each."""
        ids = np.repeat(self.ids.take(symbol, mode="clip"), size)
        spelled = np.flatnonzero(symbol >= len(self.ids))
        many = size[spelled]
        place = np.arange(many.sum()) - np.repeat(_before(many), many)
        point, at, many = (np.repeat(part, many) for part in (symbol[spelled] - len(self.ids), _before(size)[spelled], many))
        part = point >> 6 * (many - 1 - place)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[many]
        ids[at + place] = self.byte + np.where(place == 0, lead | part, 0x80 | part & 0x3F)
        return ids

    def lattice(self, points: np.ndarray, starts: np.ndarray) -> Lattice:
        """All pieces at all characters of the stretches that begin at ``starts``."""
        n = len(points)
        fitting = list(self._fitting(points, starts))
        count, reach = np.ones(n, dtype=np.int64), np.arange(1, n + 1)
        for at, length, _ in fitting[1:]:
            count[at] += 1
            reach[at] = at + length
        opens = np.ones(n + 1, dtype=bool)
        opens[1:] = np.maximum.accumulate(reach) <= np.arange(1, n + 1)
        cuts = np.flatnonzero(opens)
        left = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(n)  # characters up to the next cut
        # Characters as far from the next cut, with as many pieces, are handled together.
        kind = left * (count.max(initial=0) + 1) + count
        order = np.argsort(kind.astype(np.min_scalar_type(kind.max(initial=0))), kind="stable")
        before = np.append(0, np.cumsum(count[order]))
        first = np.zeros(n, dtype=np.int64)
        first[order] = before[:-1]
        symbol, onward, onto = np.zeros((3, before[-1]), dtype=np.int64)
        used = first.copy()
        for at, length, found in fitting:
            piece, end = used[at], at + length
            symbol[piece] = found
            inside = ~opens[end]
            onward[piece] = length * inside
            onto[piece] = np.where(inside, end, n)
            used[at] += 1
        share = self.weights.take(symbol, mode="clip")
        spelled = np.flatnonzero(symbol >= len(self.ids))
        share[spelled] = self.rare * self._bytes(symbol[spelled])
        # Log probability of all ways to the next cut, from the last characters before it backwards.
        ahead = np.zeros(n + 1)
        levels = np.append(np.flatnonzero(np.diff(kind[order], prepend=0)), n)
        for low, high in zip(levels, levels[1:], strict=False):
            pieces = slice(before[low], before[high])
            ways = (share[pieces] + ahead[onto[pieces]]).reshape(high - low, -1).T.copy()
            top = ways.max(axis=0)
            total = top + np.log(np.exp(ways - top).sum(axis=0))
            ahead[order[low:high]] = total
            share[pieces] = (ways - total).T.ravel()
        return Lattice(first, count, opens, symbol, onward, share, np.exp(share))

    def sample(self, texts: list[str], seeds: list[str], count: int = SAMPLES) -> list[Drawn]:
        """Up to ``count`` distinct segmentations of every text, which depend on the text and its seed alone."""
        points, bounds = code_points([SPACE + t if t else "" for t in texts])
        points = np.where(points == ord(" "), np.uint32(ord(SPACE)), points)
        n = len(points)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        # Equal words share their part of the lattice; ``place`` is where each character is in it.
        space = (points == ord(SPACE)) & (not self.spaced)
        space[1:] &= ~space[:-1]
        space[bounds[bounds < n]] = True
        starts = np.flatnonzero(space)
        sizes = np.diff(np.append(starts, n))
        number, new = _numbered(points, starts)
        kept = _before(sizes[new])
        lattice = self.lattice(points[np.repeat(new, sizes)], kept)
        place = np.arange(n) + np.repeat(kept[number] - starts, sizes)
        cuts = np.flatnonzero(lattice.opens[place])
        rounds = np.arange(1, count + 1, dtype=np.uint64) * _STEP
        seed = np.array([int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest()) for s in seeds], dtype=np.uint64)
        noise = mixed((seed - bounds[:-1].astype(np.uint64) * _STEP)[owner] + np.arange(n, dtype=np.uint64) * _STEP)
        # Sets of segmentations not drawn yet: text, minus the largest noisy value, and where they branch off from
        # which earlier segmentation, with which pieces excluded there (one bit each).
        sets = (np.arange(len(texts)), np.log(_waits(seed)), np.zeros(len(texts), np.int64), bounds[:-1], np.zeros(len(texts), np.uint64))
        earlier, found = [], []
        for k in range(count + 1):
            order = np.lexsort((sets[1], sets[0]))
            sets = tuple(part[order] for part in sets)
            best = np.diff(sets[0], prepend=-1) > 0
            text, minus, origin, branch, gone = (part[best] for part in sets)
            sets = tuple(part[~best] for part in sets)
            bound = np.full(len(texts), np.inf)
            bound[text] = minus
            if k == count:
                break
            start, source = np.full(len(texts), n), np.full(len(texts), -1)
            start[text], source[text] = branch, origin
            chosen, others = np.full(n, -1), np.zeros(n)
            for j, (steps, own, piece) in enumerate(earlier):
                same = np.flatnonzero((source[own] == j) & (steps < start[own]))
                chosen[steps[same]] = piece[same]
            real = branch < bounds[text + 1]
            branch, gone = branch[real], gone[real]
            at = self._draw(lattice, place, branch, noise, rounds[k], chosen, others, gone)
            at = np.concatenate((at, cuts[cuts > start[owner[cuts]]]))
            while len(at):
                at = self._draw(lattice, place, at, noise, rounds[k], chosen, others)
            steps = np.flatnonzero(chosen >= 0)
            own, piece = owner[steps], chosen[steps]
            earlier.append((steps, own, piece))
            so_far = np.append(0.0, np.cumsum(lattice.share[piece]))
            heads = np.searchsorted(steps, bounds)
            log_prob = np.diff(so_far[heads])
            symbol = lattice.symbol[piece]
            size = self._bytes(symbol)
            ends = np.append(0, np.cumsum(size))[heads]
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.diff(ends)[text])).astype(np.int32), self._spelled(symbol, size))
            found.append((text, ids, log_prob[text]))
            # The rest of each set branches off at one of the steps; its largest value lies below the one drawn.
            rest = others[steps]
            new = np.flatnonzero((steps >= start[own]) & (rest > 0))
            steps, own, piece = steps[new], own[new], piece[new]
            value = np.log(_waits(noise[steps] - rounds[k]) / rest[new]) - (so_far[new] - so_far[heads[own]])
            near = _least(value, own, count - k)  # no others can be drawn any more
            steps, own, piece = steps[near], own[near], piece[near]
            value = np.logaddexp(bound[own], value[near])
            without = np.zeros(len(texts), dtype=np.uint64)
            without[owner[branch]] = gone
            excluded = np.where(steps == start[own], without[own], 0) | _ONE << (piece - lattice.first[place[steps]]).astype(np.uint64)
            sets = tuple(map(np.concatenate, zip(sets, (own, value, np.full(len(own), k), steps, excluded), strict=True)))
        return [Drawn(text, ids, p, -np.expm1(-np.exp(np.minimum(p + bound[text], 700.0)))) for text, ids, p in found]

    @staticmethod
    def _draw(
        lattice: Lattice, place: np.ndarray, at: np.ndarray, noise: np.ndarray, turn: np.uint64, chosen: np.ndarray, others: np.ndarray, gone: np.ndarray | None = None
    ) -> np.ndarray:
        """Choose a piece at each character in ``at``, and note the probability of all others there.

        Every piece waits for an exponential time with its probability as rate; the first one is
        chosen. Pieces whose bit is set in ``gone`` can't be. Returns where the chosen ones end, except at cuts.
        """
        count = lattice.count[place[at]]
        order = np.argsort(count.astype(np.uint8), kind="stable")
        at = at[order]
        first, number, rest = lattice.first[place[at]], np.zeros(len(at), dtype=np.int64), np.zeros(len(at))
        ends = np.cumsum(np.bincount(count, minlength=2))
        # Characters with equally many pieces are handled together, one row per piece; a single piece needs no draw.
        for many in np.flatnonzero(np.diff(ends[1:])) + 2:
            some, row = slice(ends[many - 1], ends[many]), np.arange(many)[:, None]
            rate = lattice.chance[first[some] + row]
            if gone is not None:
                rate[(gone[order[some]] >> row.astype(np.uint64) & _ONE) > 0] = 0.0
            with np.errstate(divide="ignore"):
                wait = _waits(mixed(noise[at[some]] + turn) + row.astype(np.uint64) * _STEP) / rate
            won = wait == wait.min(axis=0)
            number[some] = (won * row.astype(np.uint8)).max(axis=0)
            rest[some] = (rate * ~won).sum(axis=0)
        piece = first + number
        chosen[at], others[at] = piece, rest
        onward = lattice.onward[piece]
        going = np.flatnonzero(onward)
        return at[going] + onward[going]

    def decode(self, ids: list[int]) -> str:
        """The text of any segmentation."""
        return self.model.decode(ids)


_LOADED: dict[str, Segmenter] = {}


def segmenter(path: str) -> Segmenter:
    """The segmenter of a model file, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = Segmenter(path)
    return _LOADED[path]


def sampled_segmentations(rows: DataFrame, keys: list[str], model_path: str, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """``samples`` distinct segmentations of every row's whole ``text``, fewer if it has fewer.

    Returns the ``keys``, sample (from 0, in the order drawn), ids, log_prob and inclusion (the
    probability that the segmentation is among those drawn, given the first one left out).
    Null and empty texts have one, without ids. The noise is seeded by the keys' values, so
    rows with equal keys and texts get equal results. Other columns are ignored.
    """
    width = len(keys)

    def drawn(batches):
        cutter = segmenter(model_path)
        for batch in batches:
            for low, texts in groups(batch.column(width), size=SEARCH_BYTES):
                part = batch.select(range(width)).slice(low, len(texts))
                seeds = [f"{seed}:" + ":".join(map(str, key)) for key in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                for k, found in enumerate(cutter.sample(texts, seeds, samples)):
                    number = pa.array(np.full(len(found.text), k, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(found.text)).columns, number, found.ids, pa.array(found.log_prob), pa.array(found.inclusion)],
                        [*keys, "sample", "ids", "log_prob", "inclusion"],
                    )

    chosen = rows.select(*keys, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(drawn, f"{fields}, sample int, ids array<int>, log_prob double, inclusion double")
