"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits a sample of the vectors by hyperplanes between two centres, which start as
two random vectors, down to small leaves. Every vector belongs to one leaf per tree. A query
walks all trees at once through one priority queue, ordered by how far it lies on the wrong
side of the splits, until it has reached a share of the leaves. Their vectors are compared
exactly. Vectors with little structure need a large share for a high recall.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.llm.storage import staged

TREES = 4
# A leaf holds at least this many sampled vectors, and at least this part of the sample: a query reaches a fixed share
# of the leaves, so more leaves would only mean more partial results.
LEAF_ROWS, LEAF_PART = 400, 1 / 50
# A query reaches this share of all leaves, and in small tables enough leaves for this many rows.
SEARCHED_SHARE = 0.27
SEARCHED_ROWS = 5_000
# The trees are fitted on about this many vectors at most; all vectors are indexed.
SAMPLE_ROWS = 60_000
# Vectors of a leaf, and queries, that one task compares at a time; more are dealt out over several tasks.
BLOCK_ROWS = 10_000


@dataclass
class Tree:
    """Split nodes: normal, offset and two children; a child below 0 is leaf ``-child - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.full(len(vectors), 0 if len(self.normals) else -1)
        while len(at := np.flatnonzero(node >= 0)):
            here = node[at]
            side = np.einsum("ij,ij->i", vectors[at], self.normals[here]) > self.offsets[here]
            node[at] = self.children[here, side.astype(np.int64)]
        return -node - 1


def grow(sample: np.ndarray, leaf: int, random: np.random.Generator) -> Tree:
    """A tree whose leaves hold at most ``leaf`` sampled vectors (more where they are equal)."""
    normals, offsets, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        rows, above = waiting.pop()
        name = None
        if len(rows) > leaf:
            a, b = sample[random.choice(rows, 2, replace=False)]
            some = sample[random.choice(rows, min(len(rows), 2000), replace=False)]
            for _ in range(8):
                upper = some @ (a - b) > (a @ a - b @ b) / 2
                if upper.all() or not upper.any():
                    break
                a, b = some[upper].mean(axis=0), some[~upper].mean(axis=0)
            side = sample[rows] @ (a - b)
            middle = float(a @ a - b @ b) / 2
            right = side > middle
            if right.any() and not right.all():
                name = len(normals)
                normals.append(a - b)
                offsets.append(middle)
                children.append([0, 0])
                waiting += [(rows[~right], (name, 0)), (rows[right], (name, 1))]
        if name is None:
            leaves += 1
            name = -leaves
        if above:
            children[above[0]][above[1]] = name
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2), leaves)


def nearest_leaves(query: np.ndarray, forest: list[Tree], wanted: int) -> list[tuple[int, int]]:
    """(tree, leaf) of the ``wanted`` most promising leaves of all trees."""
    sides = [t.normals @ query - t.offsets for t in forest]
    lengths = [np.linalg.norm(t.normals, axis=1) for t in forest]
    queue = [(0.0, k, 0 if len(t.normals) else -1) for k, t in enumerate(forest)]
    found = []
    while queue and len(found) < wanted:
        far, k, node = heapq.heappop(queue)
        if node < 0:
            found.append((k, -node - 1))
            continue
        margin = float(sides[k][node] / (lengths[k][node] or 1.0))
        near = int(margin > 0)
        heapq.heappush(queue, (far, k, int(forest[k].children[node, near])))
        heapq.heappush(queue, (max(far, abs(margin)), k, int(forest[k].children[node, 1 - near])))
    return found


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with a finite, non-zero vector of the most frequent length."""
    size = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("vector") == (size["n"] if size else 0)) & ~bad & F.exists("vector", lambda x: x != 0))


def search(vectors: DataFrame, is_query, neighbours: int = 10, trees: int = TREES, share: float = SEARCHED_SHARE, seed: int = 1) -> DataFrame:
    """The nearest rows of every query row: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on vec_id. Score is the
    Euclidean distance in double precision; ties go to the smaller vec_id, and a query never
    finds its own row. Null and zero vectors, and those with a null or non-finite component or
    an unusual length, take no part. Equal vectors are indexed by their smallest ids only, as
    no other can be among the nearest. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    same = [F.xxhash64("vector").alias("key"), F.hash("vector").alias("key2")]
    rows = _usable(vectors.select("vec_id", "vector")).select("*", *same)
    copies = Window.partitionBy("key", "key2").orderBy("vec_id")
    indexed = staged(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1), "vectors")
    asked = rows.where(is_query)
    distinct = indexed.join(asked.select("key", "key2").distinct(), ["key", "key2"]).where("copy = 1")
    total, questions = indexed.count(), distinct.count()
    sample = indexed.select("vec_id", "vector").where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= int(1_000_003 * min(1.0, SAMPLE_ROWS / max(total, 1))))
    points = np.array([r["vector"] for r in sample.orderBy("vec_id").collect()], dtype=np.float64)
    random = np.random.default_rng(seed)
    forest = [grow(points, max(LEAF_ROWS, int(len(points) * LEAF_PART)), random) for _ in range(trees)] if len(points) else []
    leaves = sum(t.leaves for t in forest)
    wanted = max(1, math.ceil(share * leaves), math.ceil(SEARCHED_ROWS * leaves / max(total, 1)))
    row_blocks = math.ceil(total * trees / max(leaves, 1) / BLOCK_ROWS) or 1
    query_blocks = math.ceil(questions * min(1, wanted / max(leaves, 1)) / BLOCK_ROWS) or 1
    shared = spark.sparkContext.broadcast(forest)

    def members(frames):
        for frame in frames:
            matrix = np.stack(frame["vector"]).astype(np.float64)
            for k, tree in enumerate(shared.value):
                yield frame.assign(tree=k, leaf=tree.leaf_of(matrix))

    def reached(frames):
        for frame in frames:
            found = [nearest_leaves(np.asarray(v, dtype=np.float64), shared.value, wanted) for v in frame["vector"]]
            out = frame.loc[frame.index.repeat([len(f) for f in found])]
            both = np.array([x for f in found for x in f], dtype=np.int64).reshape(-1, 2)
            yield out.assign(tree=both[:, 0], leaf=both[:, 1])

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(queries):
            matrix, ids = np.stack(members["vector"]).astype(np.float64), members["vec_id"].to_numpy()
            for key, key2, vector in zip(queries["key"], queries["key2"], queries["vector"], strict=True):
                distance = np.sqrt(((matrix - np.asarray(vector, dtype=np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids, distance))[: neighbours + 1]
                out.append(pd.DataFrame({"key": key, "key2": key2, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"key": [], "key2": [], "vec_id": [], "score": []})

    kind = vectors.schema["vector"].dataType.simpleString()
    index = indexed.select("vec_id", "vector").mapInPandas(members, f"vec_id long, vector {kind}, tree int, leaf int")
    index = index.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)))
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    probes = distinct.select("key", "key2", "vector").repartition(F.col("key")).mapInPandas(reached, f"key long, key2 int, vector {kind}, tree int, leaf int")
    probes = probes.withColumn("query_block", F.pmod(F.xxhash64("key"), F.lit(query_blocks)).cast("int"))
    probes = probes.withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
    block = ["tree", "leaf", "row_block", "query_block"]
    near = index.groupBy(*block).cogroup(probes.groupBy(*block)).applyInPandas(compare, "key long, key2 int, vec_id long, score double").distinct()
    by_vector = Window.partitionBy("key", "key2").orderBy("score", "vec_id")
    near = near.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= neighbours + 1)
    found = asked.select(F.col("vec_id").alias("query_id"), "key", "key2").join(near, ["key", "key2"]).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)
