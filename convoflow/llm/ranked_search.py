"""Ranked search over a grid of terms and documents, kept as quadtrees of greatest impacts.

The documents of a block are the columns of a grid, its terms the rows, and a cell holds what the
term adds to the document's score before weighting. A K2-treap stores the grid: every node stands
for a square, keeps the greatest impact in it and a mask of its quadrants that aren't empty.
The rows of all terms of an item are followed down together. The sum of their weighted maxima
over a range of documents bounds every score in it, so the ranges that promise most are split
first, and ranges that can't reach the scores found already are left out.
"""

from __future__ import annotations

import heapq
import math
import re
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.llm.shingles import groups, mixed
from convoflow.llm.storage import staged

TOP = 50

# Texts are read in parts of about this many bytes; a block of the index has about this many cells.
PART_BYTES, BLOCK_CELLS = 1 << 20, 1 << 16
# Document ranges split in one step, and distinct terms of items that are searched together.
RANGES_AT_ONCE, TERMS_AT_ONCE = 1 << 14, 1_000_000
# Parts that an item's candidates are ranked in first.
PARTS = 64

# A term is a run of ASCII letters and digits and of any characters beyond ASCII; these bytes lie between.
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_FACTOR = 0x9E3779B97F4A7C15
_BITS = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int64)
# A reader holds one row group of index blocks at a time.
GROUP_BYTES = 8 << 20
INDEX_COLUMNS = "documents array<{kind}>, terms binary, holders binary, rows binary, masks binary, maxima binary"


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A random value per byte of a term, the same for both cases of A to Z; 0 between terms."""
    lower = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], dtype=np.uint64)
    between = np.array([bool(_BETWEEN.match(bytes([b]))) for b in range(256)])
    return np.where(between, np.uint64(0), mixed((lower + np.uint64(1)) * np.uint64(_FACTOR)) | np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd factor and of its inverse, modulo 2^64."""
    out = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, 64-bit hash) of every term of the texts, in order; the bytes are read in parts cut between terms."""
    raw = [t.encode("utf-8", "surrogatepass") + b"\0" for t in texts]
    bounds, data = np.cumsum([len(t) for t in raw]), b"".join(raw)
    owners, found, low = [], [], 0
    while low < len(data):
        cut = _BETWEEN.search(data, low + PART_BYTES)
        high = cut.end() if cut else len(data)
        symbols = _symbols()[np.frombuffer(data[low:high], dtype=np.uint8)]
        inside = np.zeros(len(symbols) + 1, dtype=np.int8)
        inside[1:] = symbols != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers(1 << (len(symbols) - 1).bit_length())
        total = np.append(np.uint64(0), np.cumsum(symbols * power[: len(symbols)]))
        owners.append(np.searchsorted(bounds, starts + low, side="right"))
        found.append(mixed((total[ends] - total[starts]) * inverse[starts]))
        low = high
    return np.concatenate(owners or [np.zeros(0, np.int64)]), np.concatenate(found or [np.zeros(0, np.uint64)])


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, hash, occurrences) of distinct pairs."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a 0 between all bits of numbers below 2^32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def quadtree(key: np.ndarray, value: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Quadrant masks and greatest values of all nodes, the root first, from sorted distinct cells.

    ``key`` interleaves the bits of a cell's row and column. The cells themselves come last and
    have no mask.
    """
    masks, maxima = [], [value]
    for _ in range(levels):
        parent = key >> np.uint64(2)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (key & np.uint64(3)).astype(np.uint8), first))
        value, key = np.maximum.reduceat(value, first), parent[first]
        maxima.append(value)
    return np.concatenate(masks[::-1] or [np.zeros(0, np.uint8)]), np.concatenate(maxima[::-1])


def _levels(rows: int, columns: int) -> int:
    return max(rows - 1, columns - 1, 1).bit_length()


def _totals(batches):
    """Number of documents with a term, and of all their terms."""
    for batch in batches:
        for _, texts in groups(batch.column(0), size=PART_BYTES):
            owner, _ = text_terms(texts)
            yield pa.RecordBatch.from_pydict({"documents": [len(np.unique(owner))], "terms": [len(owner)]})


def index(documents: DataFrame) -> DataFrame:
    """The search index of ``documents`` (doc_id, text), written to the work folder; a row is a block.

    Each task indexes the texts that it reads, so nothing is shuffled. A document's impacts depend
    on the number and mean length of all documents, which are counted first. Null texts and texts
    without a term are no documents. Repeated ids count as several documents. Other columns are
    ignored.
    """
    documents_total, terms_total = documents.select("text").mapInArrow(_totals, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    kind = documents.schema["doc_id"].dataType.simpleString()

    def block(ids: list[pa.Array], lengths: list[np.ndarray], cells: list[tuple]) -> pa.RecordBatch:
        ids, n = pa.concat_arrays(ids), np.concatenate(lengths)
        column, hashes, times = (np.concatenate(c) for c in zip(*cells, strict=True))
        has = np.flatnonzero(n)
        order = has[pc.sort_indices(ids.take(pa.array(has))).to_numpy()]  # so that ties go to the smaller id
        place = np.zeros(len(n), dtype=np.int64)
        place[order] = np.arange(len(order))
        terms, row = np.unique(hashes, return_inverse=True)
        holders = np.bincount(row)
        rows = np.empty(len(terms), dtype=np.int32)
        rows[np.argsort(-holders, kind="stable")] = np.arange(len(terms))  # frequent terms side by side share nodes
        key = (_spread(rows[row]) << np.uint64(1)) | _spread(place[column])
        by_key = np.argsort(key)
        damping = np.array([50 + 50 * x * documents_total // terms_total for x in n.tolist()], dtype=np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 20 * damping[column])
        masks, maxima = quadtree(key[by_key], impact[by_key].astype(np.int32), _levels(len(terms), len(order)))
        binary = [pa.array([a.tobytes()], pa.binary()) for a in (terms, holders.astype(np.int32), rows, masks, maxima)]
        ids = ids.take(pa.array(order))
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *binary], ["documents", "terms", "holders", "rows", "masks", "maxima"])

    def build(batches):
        ids, lengths, cells, rows, size = [], [], [], 0, 0
        for batch in batches:
            for first, texts in groups(batch.column(1), size=PART_BYTES):
                owner, hashes = text_terms(texts)
                ids.append(batch.column(0).slice(first, len(texts)))
                lengths.append(np.bincount(owner, minlength=len(texts)))
                owner, hashes, times = _distinct(owner, hashes)
                cells.append((owner + rows, hashes, times))
                rows, size = rows + len(texts), size + len(owner)
                if size >= BLOCK_CELLS:
                    yield block(ids, lengths, cells)
                    ids, lengths, cells, rows, size = [], [], [], 0, 0
        if size:
            yield block(ids, lengths, cells)

    return staged(documents.select("doc_id", "text").mapInArrow(build, INDEX_COLUMNS.format(kind=kind)), "search-index", compression="zstd", **{"parquet.block.size": GROUP_BYTES})


class Treap:
    """One block of the index, ready to be searched."""

    def __init__(self, documents: int, terms: bytes, rows: bytes, masks: bytes, maxima: bytes):
        self.terms, self.rows = np.frombuffer(terms, np.uint64), np.frombuffer(rows, np.int32)
        self.masks, self.maxima = np.frombuffer(masks, np.uint8), np.frombuffer(maxima, np.int32)
        self.levels = _levels(len(self.terms), documents)
        quadrants = _BITS[self.masks]
        self.child = np.cumsum(quadrants) - quadrants + 1  # a node's first child

    def best(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, floor: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, column, score) of the documents that may be among the ``top`` of an item.

        ``item`` (ascending), ``term`` and ``weight`` are the rows of all items; ``floor`` holds the
        least score that still counts for each item, and rises as better ones are found.
        """
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        item, row, weight = item[known], self.rows[at[known]], weight[known]
        nothing = np.zeros(0, dtype=np.int64)
        if not len(item):
            return nothing, nothing, nothing
        # A set of ranges: item, column prefix, bound, number of paths; and the paths: node, row, weight.
        opens = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
        bound = np.add.reduceat(weight * self.maxima[0], opens)
        most = np.zeros(len(floor))
        most[item[opens]] = bound
        start = (item[opens], np.zeros(len(opens), np.int64), bound, np.diff(np.append(opens, len(item))), np.zeros(len(item), np.int64), row, weight)
        queue, number, found = [(-1.0, 0, 0, start)], count(1), (nothing, nothing, nothing)
        while queue:
            _, _, level, ranges = heapq.heappop(queue)
            ranges = _picked(ranges, np.flatnonzero(ranges[2] >= floor[ranges[0]]))
            if not len(ranges[0]):
                continue
            halves = [self._half(ranges, level, side) for side in (0, 1)]
            ranges = tuple(np.concatenate(c) for c in zip(*halves, strict=True))
            if level + 1 == self.levels:
                found = _leading(*(np.concatenate(c) for c in zip(found, ranges[:3], strict=True)), floor, top)
                continue
            promise = ranges[2] / most[ranges[0]]
            order = np.argsort(-promise) if len(promise) > RANGES_AT_ONCE else np.arange(len(promise))
            for low in range(0, len(order), RANGES_AT_ONCE):
                some = order[low : low + RANGES_AT_ONCE]
                heapq.heappush(queue, (-promise[some].max(), next(number), level + 1, _picked(ranges, some)))
        return found

    def _half(self, ranges: tuple, level: int, side: int) -> tuple:
        """The lower or upper half of every document range that any of its rows still has a cell in."""
        item, prefix, _, paths, node, row, weight = ranges
        owner = np.repeat(np.arange(len(item)), paths)
        quadrant = 2 * ((row >> (self.levels - 1 - level)) & 1) + side
        mask = self.masks[node]
        has = np.flatnonzero((mask >> quadrant) & 1)
        owner, row, weight = owner[has], row[has], weight[has]
        node = self.child[node[has]] + _BITS[mask[has] & ((1 << quadrant[has]) - 1)]
        if not len(owner):
            return tuple(c[:0] for c in ranges)
        opens = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        bound = np.add.reduceat(weight * self.maxima[node], opens)
        kept = owner[opens]
        return item[kept], 2 * prefix[kept] + side, bound, np.diff(np.append(opens, len(owner))), node, row, weight


def _picked(ranges: tuple, which: np.ndarray) -> tuple:
    """Some of the ranges with their paths, in the given order."""
    item, prefix, bound, paths, *rows = ranges
    starts, n = (np.cumsum(paths) - paths)[which], paths[which]
    at = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return item[which], prefix[which], bound[which], n, *(c[at] for c in rows)


def _leading(item: np.ndarray, column: np.ndarray, score: np.ndarray, floor: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each item, ties by column; raises ``floor`` where an item has that many."""
    order = np.lexsort((column, -score, item))
    item, column, score = item[order], column[order], score[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    last = place == top - 1
    floor[item[last]] = np.maximum(floor[item[last]], score[last])
    keep = place < top
    return item[keep], column[keep], score[keep]


def _holders(blocks: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` term hashes (ascending) occurs."""
    shared = blocks.sparkSession.sparkContext.broadcast(wanted)

    def count_them(batches):
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for terms, holders in zip(*batch.columns, strict=True):
                terms = np.frombuffer(terms.as_py(), np.uint64)
                at = np.minimum(np.searchsorted(terms, shared.value), len(terms) - 1)
                total += np.where(terms[at] == shared.value, np.frombuffer(holders.as_py(), np.int32)[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[some].view(np.int64)), pa.array(total[some])], ["term", "n"])

    counted = blocks.select("terms", "holders").mapInArrow(count_them, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist(), strict=True))


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of all items; rows with the same id are one item."""
    kind = items.schema["item_id"].dataType.simpleString()

    def split(batches):
        for batch in batches:
            for first, texts in groups(batch.column(1), size=PART_BYTES):
                owner, hashes, _ = _distinct(*text_terms(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)).take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term long").distinct()


def _searched(blocks: DataFrame, wanted: DataFrame, total: int, top: int) -> DataFrame:
    """Candidates (item_id, doc_id, score) for one group of items, given by their terms."""
    table = wanted.toArrow()
    names = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item, term = names.indices.to_numpy().astype(np.int64), table["term"].to_numpy().view(np.uint64)
    order = np.lexsort((term, item))
    item, term = item[order], term[order]
    holders = _holders(blocks, np.unique(term))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(t, 0) + 1))) for t in term.view(np.int64).tolist()], dtype=np.int64)
    shared = blocks.sparkSession.sparkContext.broadcast((names.dictionary, item, term, weight))

    def look(batches):
        names, item, term, weight = shared.value
        floor, leading = np.ones(len(names), dtype=np.int64), (np.zeros(0, dtype=np.int64),) * 3
        for batch in batches:
            for documents, *treap in zip(*batch.columns, strict=True):
                found = Treap(len(documents), *(part.as_py() for part in treap)).best(item, term, weight, floor, top)
                leading = _leading(*(np.concatenate(c) for c in zip(leading, found, strict=True)), floor, top)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(found[0])), documents.values.take(pa.array(found[1])), pa.array(found[2])], ["item_id", "doc_id", "score"])

    item_kind, kind = wanted.schema["item_id"].dataType, blocks.schema["documents"].dataType.elementType
    return blocks.select("documents", "terms", "rows", "masks", "maxima").mapInArrow(look, f"item_id {item_kind.simpleString()}, doc_id {kind.simpleString()}, score long")


def search(blocks: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of an ``index`` for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    With N documents and a term in df of them, the term weighs floor(1000 ln((2N+2) / (2df+1))).
    A score sums weight times impact over the item's distinct terms; impacts grow with the term's
    occurrences and shrink with the document's length. Only scores above 0 count and equal ones
    are ranked by doc_id. Items are searched in groups of a bounded number of terms. An item
    without terms has no rows; rows with the same item_id are one item. Other columns are ignored.
    """
    terms = staged(_item_terms(items), "item-terms")
    total = blocks.agg(F.sum(F.size("documents"))).first()[0] or 0
    groups_wanted = max(1, math.ceil(terms.count() / TERMS_AT_ONCE))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups_wanted))
    found = reduce(DataFrame.union, [_searched(blocks, terms.where(group == g), total, top) for g in range(groups_wanted)])
    # First in parts of each item, so that no task gets all candidates of an item.
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
