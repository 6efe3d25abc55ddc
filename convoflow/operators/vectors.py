"""Nearest help-centre passage for each question embedding.

Passages are grouped into cells around pivots (a hash-chosen sample of passages);
each passage belongs to its nearest pivot and each cell records its radius.

* exact search: a question is first compared with its home cell (nearest pivot), which
  gives an upper bound ``bound`` on its nearest distance. By the triangle
  inequality a passage of cell c is at least ``d(q, pivot_c) - radius_c``
  away, so only cells with that distance at most ``bound`` are compared next.
  A question that can't rule out most cells is compared with all passages.
* approximate search: a question is compared with its ``probes`` nearest cells.

The questions and passages of a cell are dealt out in blocks of bounded size, and each pair
of blocks is compared with one matrix product. Distances are those of the original
vectors, in double precision. Vectors of different models are never compared: every cell
belongs to one model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Embedding length of each known model; other lengths are unusable.
MODEL_DIMS = {"emb-a": 32, "emb-b": 48}
# Most cells per model. The exact search needs few, as it often compares a question with many of them.
MAX_PIVOTS = 1024
EXACT_PIVOTS = 64
# Cells that the approximate search looks at. Questions far from all passages need several: with 3 only 87 % of the
# questions found a passage at most 5 % further away than the nearest, with 12 nearly all; without any structure in the vectors 12 reach 94 %.
PROBES = 16
# Cells that a question is sent to one by one; with more it is compared with all passages.
OPEN_CELLS = 8
ALL_CELLS = -1
# Questions and passages that one task compares at a time, and those of one matrix product (which fits a core's cache).
QUESTION_BLOCK, PASSAGE_BLOCK = 16_384, 32_768
PRODUCT_ROWS, PRODUCT_COLUMNS = 32, 8_192
DEFAULT_THRESHOLD = 5.0
DEFAULT_FALLBACK = "죄송합니다. 관련 정보를 찾지 못했습니다."
# Rounding errors of distances from matrix products, relative to the vectors' lengths.
_SLACK = 1e-6
# Largest squared length whose products are safe from overflow in single precision.
_SINGLE_LIMIT = 1e30


def usable(text_vectors: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Rows whose vector is non-null, has no null element and has its model's length."""
    dims = dims or MODEL_DIMS
    want = None
    for model, n in dims.items():
        want = (F.when(F.col("model") == model, F.lit(n)) if want is None else want.when(F.col("model") == model, F.lit(n)))
    vec = F.col("vec")
    ok = vec.isNotNull() & (F.size(vec) == want) & F.forall(vec, lambda x: x.isNotNull())
    return text_vectors.where(F.coalesce(ok, F.lit(False)))


def _split(text_vectors: DataFrame, dims=None) -> tuple[DataFrame, DataFrame]:
    u = usable(text_vectors, dims)
    qs = u.where(F.col("kind") == "question").select("vec_id", "ref_id", "model", "vec")
    ctx = u.where(F.col("kind") == "context").select(
        F.col("vec_id").alias("c_id"), F.col("text").alias("c_text"), "model", F.col("vec").alias("c_vec")
    )
    return qs, ctx


def _pivots(ctx: DataFrame, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """About sqrt(n) passages per model chosen by a hash of their id, at least one.

    Sampling is a per-row predicate; only the sample is ranked, so no task
    sorts all passages of a model.
    """
    counts = ctx.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    h = F.xxhash64("c_id")
    target = F.least(F.lit(max_pivots), F.ceil(F.sqrt(F.col("_n"))))
    sampled = ctx.join(F.broadcast(counts), "model").where(F.pmod(h, F.col("_n")) < target * 2).drop("_n")
    first = ctx.groupBy("model").agg(F.min_by(F.struct("c_id", "c_vec"), F.struct(h, F.col("c_id"))).alias("_p"))
    first = first.select("model", "_p.c_id", "_p.c_vec")
    cand = sampled.select("model", "c_id", "c_vec").unionByName(first).dropDuplicates(["model", "c_id"])
    w = Window.partitionBy("model").orderBy(F.xxhash64("c_id"), "c_id")
    ranked = cand.withColumn("cell", F.row_number().over(w) - 1)
    return ranked.where(F.col("cell") < max_pivots).select("model", "cell", F.col("c_vec").alias("p_vec"))


def _identity(df: DataFrame, label: str) -> DataFrame:
    return df


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass
class Cells:
    """The cells of one model: pivots, radii (below 0 for a cell without passages)."""

    pivots: np.ndarray
    radii: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot, up to rounding."""
        squares = (vectors**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * vectors @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0.0))

    def nearest(self, vectors: np.ndarray, wanted: int) -> np.ndarray:
        """The ``wanted`` nearest cells with passages of each vector (all, if fewer)."""
        filled = np.flatnonzero(self.radii >= 0)
        distances = self.distances(vectors)[:, filled]
        if wanted == 1:
            return filled[np.where(np.isnan(distances), np.inf, distances).argmin(axis=1)][:, None]
        return filled[np.argsort(distances, axis=1, kind="stable")[:, :wanted]]

    def open(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which cells, the home cell aside, may hold a passage within ``bounds`` of each vector."""
        lengths = np.sqrt((vectors**2).sum(axis=1)) + np.sqrt((self.pivots**2).sum(axis=1)).max()
        beyond = self.distances(vectors) - self.radii > (bounds + _SLACK * lengths)[:, None]
        found = ~beyond & (self.radii >= 0)
        found[np.arange(len(vectors)), self.nearest(vectors, 1)[:, 0]] = False
        return found


def _by_model(models: pa.Array, vectors: pa.Array, cells: dict[str, Cells]):
    """(positions, vectors, cells) of each model in a batch."""
    names = np.array(models.to_pylist(), dtype=object)
    for model, own in cells.items():
        at = np.flatnonzero(names == model)
        if len(at):
            yield at, _matrix(vectors.take(pa.array(at))), own


def _lists(parts: list, batch: int, kind: pa.DataType) -> pa.Array:
    """A list for each row of a batch, null if it has none.

    Each part gives the positions of some rows, the length of their lists, and all their values end to end.
    """
    lengths, known = np.zeros(batch, dtype=np.int64), np.zeros(batch, dtype=bool)
    owners, values = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for at, sizes, flat in parts:
        lengths[at], known[at] = sizes, True
        owners.append(np.repeat(at, sizes))
        values.append(flat)
    flat = np.concatenate(values)[np.argsort(np.concatenate(owners), kind="stable")]
    bounds = pa.array(np.append(0, np.cumsum(lengths)), pa.int32(), mask=np.append(~known, False))
    return pa.ListArray.from_arrays(bounds, pa.array(flat, kind))


def _rows(at: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """The rows of a matrix as a part of ``_lists``."""
    return at, matrix.shape[1], matrix.ravel()


def _pivots(ctx: DataFrame, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """About sqrt(n) passages per model chosen by a hash of their id, at least one.

    Sampling is a per-row predicate; only the sample is ranked, so no task
    sorts all passages of a model.
    """
    counts = ctx.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    h = F.xxhash64("c_id")
    target = F.least(F.lit(max_pivots), F.ceil(F.sqrt(F.col("_n"))))
    sampled = ctx.join(F.broadcast(counts), "model").where(F.pmod(h, F.col("_n")) < target * 2)
    first = ctx.groupBy("model").agg(F.min_by(F.struct("c_id", "c_vec"), F.struct(h, F.col("c_id"))).alias("_p"))
    first = first.select("model", "_p.c_id", "_p.c_vec")
    cand = sampled.select("model", "c_id", "c_vec").unionByName(first).dropDuplicates(["model", "c_id"])
    w = Window.partitionBy("model").orderBy(F.xxhash64("c_id"), "c_id")
    ranked = cand.withColumn("cell", F.row_number().over(w) - 1)
    return ranked.where(F.col("cell") < max_pivots).select("model", "cell", F.col("c_vec").alias("p_vec"))


def build_index(ctx: DataFrame, max_pivots: int = MAX_PIVOTS, keep=_identity) -> tuple[dict[str, Cells], DataFrame]:
    """The cells of each model, and the passages (model, cell, c_id, c_vec); of equal vectors only the smallest id.

    Only the pivots and radii, at most ``max_pivots`` per model, are collected.
    """
    distinct = ctx.where("c_id IS NOT NULL").groupBy("model", "c_vec").agg(F.min("c_id").alias("c_id"))
    distinct = keep(distinct, "distinct-passages")
    found: dict[str, list] = {}
    for row in _pivots(distinct, max_pivots).orderBy("model", "cell").collect():
        found.setdefault(row["model"], []).append(row["p_vec"])
    cells = {model: Cells(np.array(rows, dtype=np.float64), np.zeros(len(rows))) for model, rows in found.items()}

    @F.arrow_udf("array<double>")
    def nearest(models: pa.Array, vectors: pa.Array) -> pa.Array:
        rows = []
        for at, matrix, own in _by_model(models, vectors, cells):
            distances = own.distances(matrix)
            cell = distances.argmin(axis=1)
            rows.append(_rows(at, np.column_stack([cell, distances[np.arange(len(at)), cell]])))
        return _lists(rows, len(models), pa.float64())

    near = distinct.withColumn("_near", nearest("model", "c_vec"))
    assigned = near.select("model", F.col("_near")[0].cast("int").alias("cell"), "c_id", "c_vec", F.col("_near")[1].alias("p_dist"))
    assigned = keep(assigned, "cells")
    radii = {model: np.full(len(own.pivots), -1.0) for model, own in cells.items()}
    for row in assigned.groupBy("model", "cell").agg(F.max("p_dist").alias("radius")).collect():
        # a cell with a vector that isn't finite can never be ruled out
        radii[row["model"]][row["cell"]] = row["radius"] if np.isfinite(row["radius"]) else np.inf
    return {model: Cells(own.pivots, radii[model]) for model, own in cells.items()}, assigned.drop("p_dist")


def _longest(squares: np.ndarray) -> float:
    return squares[np.isfinite(squares)].max(initial=0.0)


def _marked(flags: np.ndarray) -> np.ndarray:
    """Flat positions of the true entries, which are few: eight entries are looked at together."""
    flat = flags.ravel()
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64))
    row, column = np.nonzero(flat[:whole].reshape(-1, 8)[eights])
    return np.concatenate((eights[row] * 8 + column, whole + np.flatnonzero(flat[whole:])))


@np.errstate(over="ignore", invalid="ignore")
def _nearest_of(questions: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance and position of the nearest passage for each question; of equally near ones the first.

    A matrix product finds the passages that may be nearest, in single precision where the lengths allow it.
    Only their distances are computed exactly.
    """
    asked, offered = (questions**2).sum(axis=1), (passages**2).sum(axis=1)
    longest = _longest(offered)
    kind = np.float32 if max(longest, _longest(asked)) < _SINGLE_LIMIT else np.float64
    # most that two sums of so many products can be off together, relative to the squared lengths
    error = (passages.shape[1] + 8) * np.finfo(kind).eps
    # the product gives the squared distances, less the question's own square
    left = np.column_stack([-2 * questions, np.ones(len(questions))]).astype(kind)
    right = np.vstack([passages.T, offered]).astype(kind)
    limits = error * (asked + 2 * longest) + np.finfo(kind).tiny
    distances, found = [], []
    for at in range(0, len(questions), PRODUCT_ROWS):
        part = slice(at, at + PRODUCT_ROWS)
        rough = left[part] @ right
        least = rough.min(axis=1)
        if np.isnan(least).any():
            least = np.fmin.reduce(rough, axis=1)
        near = ~(rough > (least + limits[part]).astype(kind)[:, None])
        row, column = np.divmod(_marked(near), len(passages))
        exact = np.sqrt(np.add.accumulate((questions[part][row] - passages[column]) ** 2, axis=1)[:, -1])
        if len(row) == len(near):  # every question has at least one candidate, so here exactly one
            first = slice(None)
        else:
            order = np.lexsort((column, exact, row))
            first = order[np.unique(row[order], return_index=True)[1]]
        distances.append(exact[first])
        found.append(column[first])
    return np.concatenate(distances), np.concatenate(found)


def _nearest_in_block(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """The nearest of the offered passages for each question; of equally near ones the smallest id."""
    if not len(asked) or not len(offered):
        return pa.table({"vec_id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64()), "c_id": pa.array([], pa.int64())})
    offered = offered.sort_by("c_id")
    questions, passages = _matrix(asked["vec"]), _matrix(offered["c_vec"])
    best, chosen = _nearest_of(questions, passages[:PRODUCT_COLUMNS])
    for at in range(PRODUCT_COLUMNS, len(passages), PRODUCT_COLUMNS):
        distances, found = _nearest_of(questions, passages[at : at + PRODUCT_COLUMNS])
        nearer = (distances < best) | (np.isnan(best) & ~np.isnan(distances))
        best, chosen = np.where(nearer, distances, best), np.where(nearer, found + at, chosen)
    return pa.table({"vec_id": asked["vec_id"], "distance": best, "c_id": offered["c_id"].to_numpy()[chosen]})


def _compared(questions: DataFrame, passages: DataFrame) -> DataFrame:
    """Nearest passages of questions (vec_id, model, cell, vec) within their cell, one per block of passages."""
    place = ["model", "cell"]
    asked = questions.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / QUESTION_BLOCK).alias("q_blocks"))
    offered = passages.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PASSAGE_BLOCK).alias("p_blocks"))
    blocks = F.broadcast(asked.join(offered, place))  # at most one row per cell

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        rows = rows.join(blocks, place).withColumn(own[:-1], F.pmod(F.xxhash64(key), F.col(own)))
        return rows.withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))).drop(own, other)

    block = [*place, "q_block", "p_block"]
    left = dealt(questions.select("vec_id", "vec", *place), "vec_id", "q_blocks", "p_blocks").groupBy(*block)
    right = dealt(passages.select("c_id", "c_vec", *place), "c_id", "p_blocks", "q_blocks")
    right = right.select("c_id", "c_vec", *[F.col(name).alias(f"p_{name}") for name in block]).groupBy(*[f"p_{name}" for name in block])
    return left.cogroup(right).applyInArrow(_nearest_in_block, "vec_id bigint, distance double, c_id bigint")


def _best(pairs: DataFrame, key: str = "vec_id") -> DataFrame:
    """Nearest passage per question among candidate pairs; ties to the smaller passage id."""
    return pairs.groupBy(key).agg(F.min(F.struct("distance", "c_id")).alias("_b")).select(key, "_b.distance", "_b.c_id")


def _search(
    text_vectors: DataFrame,
    exact: bool,
    probes: int = PROBES,
    dims=None,
    max_pivots: int = MAX_PIVOTS,
    keep=_identity,
    enough: float | None = None,
) -> DataFrame:
    qs, ctx = _split(text_vectors, dims)
    cells, passages = build_index(ctx, max_pivots, keep)
    wanted = 1 if exact else probes

    @F.arrow_udf("array<int>")
    def nearest_cells(models: pa.Array, vectors: pa.Array) -> pa.Array:
        return _lists([_rows(at, own.nearest(m, wanted)) for at, m, own in _by_model(models, vectors, cells)], len(models), pa.int32())

    @F.arrow_udf("array<int>")
    def open_cells(models: pa.Array, vectors: pa.Array, bounds: pa.Array) -> pa.Array:
        rows, limits = [], bounds.to_numpy(zero_copy_only=False)
        for at, matrix, own in _by_model(models, vectors, cells):
            found = own.open(matrix, limits[at])
            many = found.sum(axis=1) > OPEN_CELLS
            chosen = np.column_stack([found & ~many[:, None], many])
            cell = np.nonzero(chosen)[1]
            rows.append((at, chosen.sum(axis=1), np.where(cell == found.shape[1], ALL_CELLS, cell)))
        return _lists(rows, len(models), pa.int32())

    asked = qs.where("vec_id IS NOT NULL")
    asked = keep(asked.withColumn("cells", nearest_cells("model", "vec")), "questions")
    best = _best(_compared(asked.withColumn("cell", F.explode("cells")), passages))
    if exact:
        best = keep(best, "home-cells")
        unsettled = best if enough is None else best.where(F.col("distance") > F.lit(float(enough)))
        bounded = asked.join(unsettled.select("vec_id", F.col("distance").alias("bound")), "vec_id")
        others = keep(bounded.select("vec_id", "model", "vec", F.explode(open_cells("model", "vec", "bound")).alias("cell")), "open-cells")
        everywhere = passages.withColumn("cell", F.explode(F.array("cell", F.lit(ALL_CELLS))))
        best = _best(best.unionByName(_compared(others, everywhere)))
    texts = ctx.select("c_id", "c_text")
    return (
        asked.select("vec_id", "ref_id")
        .join(best, "vec_id")
        .join(texts, "c_id")
        .select(
            "vec_id",
            "ref_id",
            F.col("c_id").alias("context_vec_id"),
            F.col("c_text").alias("context_text"),
            "distance",
        )
    )


def nearest_context(
    text_vectors: DataFrame, dims=None, max_pivots: int = EXACT_PIVOTS, keep=_identity, enough: float | None = None
) -> DataFrame:
    """Exact nearest passage per usable question vector (same model only).

    With ``enough``, the search for a question may end at any passage no further away than that; questions without
    such a passage still get their nearest one.
    """
    return _search(text_vectors, exact=True, dims=dims, max_pivots=max_pivots, keep=keep, enough=enough)


def approx_nearest_context(
    text_vectors: DataFrame, probes: int = PROBES, dims=None, max_pivots: int = MAX_PIVOTS, keep=_identity
) -> DataFrame:
    """Nearest passage among the ``probes`` cells closest to each question."""
    return _search(text_vectors, exact=False, probes=probes, dims=dims, max_pivots=max_pivots, keep=keep)


def distance_gate(nearest: DataFrame, threshold: float = DEFAULT_THRESHOLD, fallback: str = DEFAULT_FALLBACK) -> DataFrame:
    """reply = the passage text, or the fallback when the distance is strictly above ``threshold``."""
    gated = F.col("distance") > F.lit(float(threshold))
    return nearest.select(
        "vec_id",
        "distance",
        gated.alias("gated"),
        F.when(gated, F.lit(fallback)).otherwise(F.col("context_text")).alias("reply"),
    )


def fill_template(template: str, query, context) -> F.Column:
    """The template with {query} and {context} replaced literally by two columns.

    The template is split once on the driver, so text inside the columns is
    never re-scanned for placeholders.
    """
    import re

    parts = []
    for piece in re.split(r"(\{query\}|\{context\})", template):
        if piece == "{query}":
            parts.append(query)
        elif piece == "{context}":
            parts.append(context)
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")
