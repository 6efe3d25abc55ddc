"""Runs: stretches of a text that repeat the same words over and over.

In a run of period q, words q apart are the same. Periods are searched octave by octave. For each
octave a text is laid out in overlapping tiles, long enough for two rounds of any of its periods,
with boundaries half an octave apart. A run then holds a whole piece between two boundaries that
comes again q words later. Where one does, the lengths of the matches that start and end at the
boundaries (the values of their Z-functions at q) tell how far the run reaches inside the tile.
Tiles are solved one by one; their fragments are shuffled by document and period and stitched.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.llm.shingles import groups, mixed
from convoflow.llm.storage import staged

LEAST_WORDS = 12
# Words of a tile, where the octave doesn't need more.
TILE_WORDS = 1 << 17
# Comparisons of pieces that are made at once.
COMPARED = 1 << 22

_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd factor and of its inverse, modulo 2^64."""
    out = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class _Tile:
    """Words of a tile, with hashes of any stretch of them."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        power, self.inverse = _powers(1 << max(self.size, 2).bit_length())
        self.total = np.append(np.uint64(0), np.cumsum(mixed(words.astype(np.uint64) * np.uint64(_FACTOR) + np.uint64(1)) * power[: self.size]))

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.total[stop] - self.total[start]) * self.inverse[start]

    def reach(self, at: np.ndarray, period: np.ndarray, most: int, side: int) -> np.ndarray:
        """How many words (at most ``most``) from ``at`` on, or before it for side -1, come again ``period`` words later."""
        found, step = np.zeros(len(at), dtype=np.int64), 1 << most.bit_length()
        while step := step >> 1:
            far = at + side * (found + step)
            low, high = np.minimum(at, far), np.maximum(at, far)
            inside = (low >= 0) & (high + period <= self.size)
            low, high = np.where(inside, low, 0), np.where(inside, high, 0)
            same = self.hash(low, high) == self.hash(low + np.where(inside, period, 0), high + np.where(inside, period, 0))
            found += np.where(inside & same, step, 0)
        return found


def tile_runs(words: np.ndarray, octave: int, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, end) of the longest stretches with each period from ``octave`` to twice that, less one.

    They have ``least`` words or more and at least two whole rounds.
    """
    tile, nothing = _Tile(words), np.zeros(0, dtype=np.int64)
    periods = np.arange(octave, 2 * octave)
    piece = (int(np.maximum(least - periods, periods).min()) + 1) // 2
    if tile.size < piece + octave:
        return nothing, nothing, nothing
    at = np.arange(tile.size - piece + 1)
    pieces = np.append(tile.hash(at, at + piece) | np.uint64(1), np.zeros(2 * octave, np.uint64))
    later = np.lib.stride_tricks.sliding_window_view(pieces, octave)
    boundaries, hits = np.arange(0, tile.size - piece - octave + 1, piece), []
    rows = max(1, COMPARED // octave)
    for low in range(0, len(boundaries), rows):
        some = boundaries[low : low + rows]
        row, column = np.nonzero(later[some + octave] == pieces[some][:, None])
        hits.append((some[row], column + octave))
    at, period = (np.concatenate(c) for c in zip(*hits, strict=True))
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + piece)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    start, stop, period = at[first], at[last] + piece, period[first]
    start = start - tile.reach(start, period, piece, -1)
    end = stop + tile.reach(stop, period, piece, 1) + period
    long = end - start >= np.maximum(least, 2 * period)
    return period[long], start[long], end[long]


def fragments(texts: list[list[bytes]], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, period, start, end) of all stretches found in the tiles of some texts, given as words.

    Where stretches are the same but for the period, only the smallest is kept: the others are
    multiples of it.
    """
    number, lengths = defaultdict(count().__next__), np.array([len(t) for t in texts], dtype=np.int64)
    # A number of its own after each text keeps runs from reaching over its end.
    words = np.fromiter((n for k, t in enumerate(texts) for n in (*map(number.__getitem__, t), -1 - k)), dtype=np.int64, count=int(lengths.sum()) + len(texts))
    owner, opens = np.repeat(np.arange(len(texts)), lengths + 1), np.cumsum(lengths + 1) - lengths - 1
    place, octave, found = np.arange(len(words)) - opens[owner], 1, [np.zeros((4, 0), dtype=np.int64)]
    while len(words := words[keep := lengths[owner] >= max(least, 2 * octave)]):
        owner, place = owner[keep], place[keep]
        overlap = 4 * octave + 2 * least
        size = max(TILE_WORDS, 2 * overlap)
        for low in range(0, max(len(words) - overlap, 1), size - overlap):
            period, start, end = tile_runs(words[low : low + size], octave, least)
            found.append(np.stack((owner[low + start], period, place[low + start], place[low + start] + end - start)))
        octave *= 2
    text, period, start, end = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start, text))
    text, period, start, end = text[order], period[order], start[order], end[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return text[new], period[new], start[new], end[new]


def _scanned(documents: DataFrame, least: int) -> DataFrame:
    """Every document's fragments and a hash of its words; its text only where there are fragments."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
                owner, *found = fragments(words, least)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(f) for f in found], fields=list(parts)))
                joined = [b" ".join(w) for w in words]
                has = np.diff(ends) > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([hashlib.sha256(j).hexdigest() for j in joined]), pa.array([j if h else None for j, h in zip(joined, has, strict=True)], pa.binary()), found],
                    ["doc_id", "words_sha256", "words", "fragments"],
                )

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, words_sha256 string, words binary, fragments array<struct<period long, start long, end long>>")


def stitched(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Whole runs from fragments (``keys``, period, start, end); of equal stretches the smallest period stays.

    Two runs of one period share fewer words than the period, two fragments of one run share more.
    """
    by_period = Window.partitionBy(*keys, "period").orderBy("start", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    numbered = pieces.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy(*keys, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy(*keys, "start", "end").agg(F.min("period").alias("period"))


def find_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every document (doc_id, text), and its text with each run cut to its first round.

    Words are what ASCII white space separates, numbered from 0. A run has ``least`` words or
    more, at least two rounds of its smallest period, and can't be extended. Columns: doc_id; runs
    (array of start, length, period in this order); collapsed, the words that are in no run after
    its first round, joined by single spaces, or null where the document has no run; and
    collapsed_sha256, which every document has. A null or empty text has no words. Repeated rows
    each give a row. Other columns are ignored.
    """
    scanned = staged(_scanned(documents, least), "run-fragments")
    has = F.size("fragments") > 0
    keys = ["doc_id", "words_sha256"]
    runs = stitched(scanned.where(has).select(*keys, F.inline("fragments")).distinct(), keys)
    listed = runs.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("runs"))
    kind, run = documents.schema["doc_id"].dataType.simpleString(), "array<struct<start long, length long, period long>>"

    def collapse(batches):
        for batch in batches:
            texts = []
            for words, runs in zip(batch.column(2), batch.column(1), strict=True):
                words, runs = words.as_py().split(), runs.values
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                start, length, period = (runs.field(k).to_numpy() for k in range(3))
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                texts.append(b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([t.decode("utf-8", "surrogatepass") for t in texts], pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())], ["doc_id", "runs", "collapsed", "collapsed_sha256"])

    listed = listed.toDF("id", "sha256", "runs")
    matching = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("words_sha256") == F.col("sha256"))
    cut = scanned.where(has).join(listed, matching).select("doc_id", "runs", "words").mapInArrow(collapse, f"doc_id {kind}, runs {run}, collapsed string, collapsed_sha256 string")
    rest = scanned.where(~has).select("doc_id", F.array().cast(run).alias("runs"), F.lit(None).cast("string").alias("collapsed"), F.col("words_sha256").alias("collapsed_sha256"))
    return cut.union(rest)
