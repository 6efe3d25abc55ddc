"""Ranked search against scores computed term by term."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from convoflow.llm import jobs, ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute(documents, items, top):
    """Scores of all documents for all items, in plain integers."""
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(TERM, text or "")]
    docs = [(d, Counter(words(t))) for d, t in documents]
    docs = [(d, c, c.total()) for d, c in docs if c]
    total, length = len(docs), sum(n for _, _, n in docs)
    holders = Counter(t for _, c, _ in docs for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words(text))
    out = []
    for item, wanted in terms.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) for t in wanted}
        scores = []
        for d, c, n in docs:
            m = 100 - 50 + (50 * n * total) // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def found(spark, documents, items, top):
    docs = spark.createDataFrame([(*r, "x") for r in documents], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    return sorted((tuple(r) for r in ranked_search.search(ranked_search.index(docs), asked, top).collect()), key=str)


@pytest.mark.parametrize("cells", [40, 1 << 18])
def test_same_ranking_as_plain_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(ranked_search, "RANGES_AT_ONCE", 8)
    rng = random.Random(4)
    vocabulary = ["the", "The", "été", "Été", "x1", "1", "가나", "𝔘𝔫𝔦", "naïve"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice((9, 69))]) + rng.choice((" ", ", ", "_", "\n\t")) for _ in range(n))
    documents = [(rng.randrange(-(2**62), 2**62), text(rng.choice((1, 5, 40, 400)))) for _ in range(150)]
    documents += [(i, documents[0][1]) for i in range(30)]  # equal scores
    documents += [(1000, None), (1001, ""), (1002, " -_ ")]
    items = [(i, text(12)) for i in range(12)] + [(3, "w1 w2"), (50, None), (51, "..."), (52, "unheard")]
    assert found(spark, documents, items, 10) == brute(documents, items, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 5) == []
    assert found(spark, [(1, "a")], [], 5) == []
    assert found(spark, [(1, None)], [(1, None)], 5) == []
    assert found(spark, [(1, "a"), (1, "a")], [(1, "a b"), (1, "a b")], 5) == brute([(1, "a"), (1, "a")], [(1, "a b")], 5)


def test_long_texts_are_cut_between_terms(monkeypatch):
    texts = ["ab cd ef" * 50, "", "gh" * 99, "ab"]
    whole = ranked_search.text_terms(texts)
    monkeypatch.setattr(ranked_search, "PART_BYTES", 7)
    for a, b in zip(whole, ranked_search.text_terms(texts), strict=True):
        np.testing.assert_array_equal(a, b)


def test_whole_benchmark(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select({"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()]
    assert sorted((tuple(r) for r in jobs.ranked_documents(spark, folder).collect()), key=str) == brute(rows("documents"), rows("benchmark"), 50)
