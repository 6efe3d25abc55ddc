"""Passages that repeat across documents, found by compact windows.

Each of a few hash functions orders the five-word shingles of a text. In the Cartesian tree of
these values a node is the least of one interval and of every passage inside the interval
that contains it, so one compact window (node, interval) stands for all those passages. Only
nodes whose interval holds a passage of the wanted length are kept, about two per such
length. Windows of different documents with the same least shingle meet. Each text is compared
with the first document that has this shingle, if they share a run of shingles near it. Where
that one does not have the passage, all earlier documents that share such a run are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.llm.near_duplicates import with_texts
from convoflow.llm.shingles import SHINGLE_WORDS, groups, mixed, shingles, split_words
from convoflow.llm.storage import staged

PASSAGE_WORDS = 50
HASHES = 3
# Of n shingles, 8 n / 9 in common are a Jaccard similarity of 0.8.
COMMON_SHARE = 8 / 9
# Runs of shingles on either side of a window's node. A passage of 46 shingles around the node holds
# three whole runs, of which one changed word can spoil two.
RUN_SHINGLES, RUNS = 11, (-4, -3, -2, -1, 1, 2, 3, 4)

_SEED = np.uint64(0xD1B54A32D192ED03)
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * _SEED)


def _sliding(values: np.ndarray, size: int, least) -> np.ndarray:
    """Minimum or maximum of every ``size`` consecutive values, in log2(size) passes."""
    width = 1
    while width * 2 <= size:
        values = least(values[:-width], values[width:])
        width *= 2
    return least(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def compact_windows(text: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, left, right) of every Cartesian tree node whose interval has ``size`` or more values.

    These nodes are exactly the minima of some ``size`` consecutive values, and the nearest
    smaller value on either side of such a node is again such a node or the text's end; so
    the tree is built from them alone.
    """
    n = len(values)
    if n < size:
        return (np.zeros(0, dtype=np.int64),) * 3
    least = np.where(text[: n - size + 1] == text[size - 1 :], _sliding(values, size, np.minimum), np.uint64(0))
    padded = np.concatenate((np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)))
    nodes = np.flatnonzero((_sliding(padded, size, np.maximum) == values) & (values > 0))
    begin, end = np.searchsorted(text, text[nodes]), np.searchsorted(text, text[nodes], side="right")
    left, right = begin.copy(), end - 1
    at, value, owner, stack = nodes.tolist(), values[nodes].tolist(), text[nodes].tolist(), []
    for k, v in enumerate(value):
        while stack and owner[stack[-1]] != owner[k]:
            stack.pop()
        while stack and value[stack[-1]] > v:
            right[stack.pop()] = at[k] - 1
        if stack:
            left[k] = at[stack[-1]] + 1
        stack.append(k)
    return nodes, left, right


def _runs_nearby(text: np.ndarray, hashes: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """16 bits for each run of shingles before and after every node, 0 for runs beyond its text."""
    total = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
    sides = np.zeros((2, len(node)), dtype=np.uint64)
    for k, run in enumerate(RUNS):
        start = node + run * RUN_SHINGLES if run < 0 else node + 1 + (run - 1) * RUN_SHINGLES
        a, b = np.clip(start, 0, len(text) - 1), np.clip(start + RUN_SHINGLES, 1, len(text))
        inside = (start >= 0) & (start + RUN_SHINGLES <= len(text)) & (text[a] == text[node]) & (text[b - 1] == text[node])
        bits = np.where(inside, mixed(total[b] - total[a]) >> np.uint64(48), np.uint64(0))
        sides[k // 4] |= bits << np.uint64(16 * (k % 4))
    return sides[0].view(np.int64), sides[1].view(np.int64)


def _windows(documents: DataFrame, words: int) -> DataFrame:
    """Compact windows of all documents: signature, doc_id, the node's word and the runs nearby."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                found = split_words(texts)
                first, hashes = shingles(found)
                text = found.text[first] if len(first) else first
                opens = np.searchsorted(found.text, np.arange(len(texts)))
                for i in range(HASHES):
                    values = mixed(hashes ^ _SEEDS[i])
                    node, _, _ = compact_windows(text, values, words - SHINGLE_WORDS + 1)
                    if len(node):
                        owner = text[node]
                        before, after = _runs_nearby(text, hashes, node)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(values[node].view(np.int64)), batch.column(0).slice(start, len(texts)).take(pa.array(owner)), pa.array((first[node] - opens[owner]).astype(np.int32)), pa.array(before), pa.array(after)],
                            ["signature", "doc_id", "at", "before", "after"],
                        )

    return documents.select("doc_id", "text").mapInArrow(scan, f"signature long, doc_id {kind}, at int, before long, after long")


def _share_run():
    """Whether a window has a run of shingles in common with the first document's window."""
    hits = []
    for side in ("before", "after"):
        for k in range(4):
            bits, first = (F.shiftrightunsigned(c, 16 * k).bitwiseAND(F.lit(0xFFFF)) for c in (side, f"first_{side}"))
            hits.append((bits != 0) & (bits == first))
    return reduce(or_, hits)


def _contexts(windows: DataFrame) -> DataFrame:
    """doc_id and a key for every stretch around a node that another document may share.

    A key stands for the node with one run, or with three or four runs in a row around it; the longer
    ones cover 34 and 45 shingles, nearly a whole passage.
    """
    bits = [F.shiftrightunsigned(side, 16 * k).bitwiseAND(F.lit(0xFFFF)) for side in ("before", "after") for k in range(4)]
    stretches = [[bits[k]] for k in range(8)] + [bits[k : k + size] for size in (3, 4) for k in range(4 - size, 5)]
    whole = lambda stretch: reduce(and_, [b != 0 for b in stretch])
    keys = F.array(*[F.when(whole(stretch), F.xxhash64("signature", F.lit(k), *stretch)) for k, stretch in enumerate(stretches)])
    return windows.select("doc_id", F.explode(F.array_compact(keys)).alias("key"))


def common_regions(hit: np.ndarray, least: int, share: float = COMMON_SHARE) -> list[tuple[int, int]]:
    """Inclusive ranges of ``hit`` with at least ``least`` entries of which ``share`` or more are true."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    out: list[list[int]] = []
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if out and out[-1][2] + high - low >= share * (high - out[-1][0]):
            out[-1][1:] = [high, out[-1][2] + high - low]
        else:
            out.append([low, high, high - low])
    return [(low, high - 1) for low, high, _ in out if high - low >= least]


def repeated_passages(documents: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``words`` or more words that an earlier document (smaller doc_id) also has.

    Rows: doc_id, first_doc_id, start and end (code points of the whole text, end exclusive)
    and n_words. At least 8 of 9 five-word shingles of a passage are in the other document (a
    Jaccard similarity of 0.8); case and punctuation are ignored. A passage in many documents
    is reported for each of them but the first, against that first one. Null, empty and
    shorter texts have none; repeats inside one document don't count. Other columns are
    ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def compare(batches):
        for batch in batches:
            for start, texts, others in groups(batch.column(2), batch.column(3)):
                own, other = split_words(texts), split_words(others)
                (first, hashes), (first_b, hashes_b) = shingles(own), shingles(other)
                text = own.text[first]
                key = lambda h, t: mixed(h + t.astype(np.uint64) * _SEED)
                hit = np.isin(key(hashes, text), key(hashes_b, other.text[first_b]))
                bounds, opens = (np.searchsorted(t, np.arange(len(texts) + 1)) for t in (text, own.text))
                rows = []
                for k in range(len(texts)):
                    for low, high in common_regions(hit[bounds[k] : bounds[k + 1]], words - SHINGLE_WORDS + 1):
                        a, b = first[bounds[k] + low], first[bounds[k] + high] + SHINGLE_WORDS - 1
                        rows.append((start + k, own.start[a], own.end[b], b - a + 1, a - opens[k]))
                if rows:
                    row, low, high, n, at = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), low, high, n, at], ["doc_id", "first_doc_id", "start", "end", "n_words", "word"])

    def compared(pairs: DataFrame) -> DataFrame:
        texts = with_texts(pairs, documents).select("doc_id", "other_id", "text", "other_text")
        return staged(texts.mapInArrow(compare, f"doc_id {kind}, first_doc_id {kind}, start long, end long, n_words long, word long"), "passages")

    windows = _windows(documents, words)
    least = windows.groupBy("signature").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id"), *[F.min_by(side, "doc_id").alias(f"first_{side}") for side in ("before", "after")])
    least = least.where("other_id < last_id").drop("last_id")
    met = windows.join(least, "signature").withColumn("near_first", _share_run() & (F.col("doc_id") != F.col("other_id")))
    met = staged(met.drop("first_before", "first_after"), "windows")
    pairs = staged(met.where("near_first").select("doc_id", "other_id").distinct(), "passage-pairs")
    found = compared(pairs)

    # Windows whose passage the first document does not have: each meets the first documents that share
    # more of what is around the node. Their number doesn't depend on how many documents share it.
    known = found.select(F.col("doc_id").alias("known_id"), "word", (F.col("word") + F.col("n_words")).alias("stop")).distinct()
    left = met.where("doc_id != other_id").join(known, (F.col("doc_id") == F.col("known_id")) & (F.col("at") >= F.col("word")) & (F.col("at") < F.col("stop")), "left_anti")
    left = staged(left.select("signature", "doc_id", "before", "after"), "windows")
    earlier = met.join(left.select("signature").distinct(), "signature", "left_semi")
    firsts = _contexts(earlier).groupBy("key").agg(F.min("doc_id").alias("other_id"))
    more = _contexts(left).distinct().join(firsts, "key").where("other_id < doc_id").select("doc_id", "other_id").distinct()
    more = staged(more.join(pairs, ["doc_id", "other_id"], "left_anti"), "passage-pairs")
    found = found.union(compared(more))

    # A passage that several earlier documents have counts for the first of them.
    found = staged(found.groupBy("doc_id", "start", "end", "n_words").agg(F.min("first_doc_id").alias("first_doc_id")), "passages")
    one, two = found.alias("one"), found.alias("two")
    within = (F.col("one.doc_id") == F.col("two.doc_id")) & (F.col("two.first_doc_id") < F.col("one.first_doc_id")) & (F.col("two.start") <= F.col("one.start")) & (F.col("one.end") <= F.col("two.end"))
    return one.join(two, within, "left_anti").select("doc_id", "first_doc_id", "start", "end", "n_words")
