"""Dense numbering and first-occurrence selection when one key holds a third of the rows."""

from __future__ import annotations

import random

from convoflow.operators.sequence import first_per_key, ordered_sequence


def _rows():
    # made-up rows for the test: key "hot" holds about a third, buckets of uneven size
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 50)}"
        rows.append((key, rng.randint(0, 40), i))
    return rows


def test_ordered_sequence_is_dense_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, bucket int, pos int")
    got = {(r.g, r.pos): r.seq for r in ordered_sequence(df, ["g"], ["bucket"], ["pos"], "seq").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_first_per_key_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, bucket int, pos int")
    got = {(r.g, r.bucket, r.pos) for r in first_per_key(df, "g", ["bucket", "pos"]).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        want.add(min((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])))
    assert got == want
