"""Nearest-passage search against an exhaustive numpy search."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from convoflow.operators import vectors as V
from convoflow.plans import vectors

DIMS = {"emb-a": 32, "emb-b": 48}


def brute_nearest(folder):
    rows = pq.read_table(f"{folder}/text_vectors.parquet").to_pylist()
    ok = [
        r for r in rows
        if r["vec"] is not None and r["model"] in DIMS and len(r["vec"]) == DIMS[r["model"]]
        and all(x is not None for x in r["vec"])
    ]
    out = {}
    for model in DIMS:
        ctx = sorted([r for r in ok if r["kind"] == "context" and r["model"] == model], key=lambda r: r["vec_id"])
        if not ctx:
            continue
        cm = np.array([r["vec"] for r in ctx], dtype=np.float64)
        for q in (r for r in ok if r["kind"] == "question" and r["model"] == model):
            d = np.sqrt(((cm - np.array(q["vec"], dtype=np.float64)) ** 2).sum(axis=1))
            i = int(np.argmin(d))  # first minimum = smallest vec_id among ties
            out[q["vec_id"]] = (q["ref_id"], ctx[i]["vec_id"], ctx[i]["text"], float(d[i]))
    return out


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_nearest_context_is_exact(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = brute_nearest(folder)
    got = {r.vec_id: (r.ref_id, r.context_vec_id, r.context_text, r.distance) for r in vectors.nearest_context(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (ref, cid, txt, d) in want.items():
        g = got[k]
        assert (g[0], g[2]) == (ref, txt) and abs(g[3] - d) <= 1e-9 * max(1.0, d)
        assert g[1] == cid or abs(g[3] - d) <= 1e-12


def test_exact_search_with_few_pivots(spark, small):
    """Many passages per cell and pruning across cells still give the exact answer."""
    want = brute_nearest(small)
    tv = spark.read.parquet(f"{small}/text_vectors.parquet")
    got = {r.vec_id: r.distance for r in V.nearest_context(tv, max_pivots=3).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k][3]) <= 1e-9 * max(1.0, want[k][3]) for k in want)


def made_up_vectors(spark, questions: int, passages: int):
    """Random vectors for the test: no question has a passage close to it. Returns them and the exact distances."""
    random = np.random.default_rng(5)
    q, c = (random.normal(size=(n, 32)).astype("float32") for n in (questions, passages))
    c[1] = c[0]  # a copy: the smaller id counts
    q[0] = c[0]
    rows = [(i, kind, f"{kind}{i}", "emb-a", f"text {i}", v.tolist()) for kind, at, m in (("question", 0, q), ("context", questions, c)) for i, v in enumerate(m, at)]
    table = spark.createDataFrame(rows, "vec_id long, kind string, ref_id string, model string, text string, vec array<float>")
    wide = [np.sqrt(((c.astype(float) - row) ** 2).sum(axis=1)) for row in q.astype(float)]
    return table, [(questions + int(d.argmin()), float(d.min())) for d in wide]


def test_exact_search_deals_cells_out_in_blocks(spark, monkeypatch):
    """No task gets a whole cell, and the nearest of all blocks counts."""
    for name in ("QUESTION_BLOCK", "PASSAGE_BLOCK", "PRODUCT_ROWS"):
        monkeypatch.setattr(V, name, 20)
    monkeypatch.setattr(V, "PRODUCT_COLUMNS", 7)
    table, want = made_up_vectors(spark, 150, 400)
    got = {r.vec_id: (r.context_vec_id, r.distance) for r in V.nearest_context(table, max_pivots=4).collect()}
    assert len(got) == 150 and got[0] == (150, 0.0)
    assert all(got[i][0] == c and abs(got[i][1] - d) < 1e-12 for i, (c, d) in enumerate(want))


def test_search_ends_at_a_passage_that_is_near_enough(spark, monkeypatch):
    """Only questions without a passage that near are compared beyond their own cell, and they get their nearest one."""
    table, want = made_up_vectors(spark, 150, 400)
    enough = float(np.median([d for _, d in want]))
    compared, compare = [], V._compared

    def noted(questions, passages):
        compared.append({r.vec_id for r in questions.select("vec_id").distinct().collect()})
        return compare(questions, passages)

    monkeypatch.setattr(V, "_compared", noted)
    got = {r.vec_id: r.distance for r in V.nearest_context(table, max_pivots=4, enough=enough).collect()}
    far = {i for i, (_, d) in enumerate(want) if d > enough}
    assert len(got) == 150 and far == {i for i, d in got.items() if d > enough}
    assert all(abs(got[i] - want[i][1]) < 1e-12 for i in far)
    assert len(compared[0]) == 150 and far <= compared[1] and len(compared[1]) < 150


def test_approx_search_serves_questions_far_from_all_passages(spark):
    """19 of 20 questions get a passage at most 5 % further away than the nearest, also where no passage is close."""
    table, want = made_up_vectors(spark, 400, 900)
    got = {r.vec_id: r.distance for r in V.approx_nearest_context(table).collect()}
    assert len(got) == 400
    assert sum(got[i] <= 1.05 * d + 1e-12 for i, (_, d) in enumerate(want)) >= 380


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_approx_nearest_context_quality(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = brute_nearest(folder)
    rows = vectors.approx_nearest_context(spark, folder).collect()
    assert {r.vec_id for r in rows} == set(want)
    tv = {r["vec_id"]: r for r in pq.read_table(f"{folder}/text_vectors.parquet").to_pylist()}
    close = 0
    for r in rows:
        q, c = tv[r.vec_id], tv[r.context_vec_id]
        assert q["model"] == c["model"]
        true = float(np.sqrt(((np.array(q["vec"], float) - np.array(c["vec"], float)) ** 2).sum()))
        assert abs(r.distance - true) <= 1e-6 * max(1.0, true)
        close += r.distance <= 1.05 * want[r.vec_id][3] + 1e-12
    assert close >= 0.95 * len(rows)


def test_distance_gate_and_prompts(spark, small):
    want = brute_nearest(small)
    gate = {r.vec_id: r for r in vectors.distance_gate(spark, small, threshold=1.0).collect()}
    for k, (_, _, txt, d) in want.items():
        assert gate[k].gated == (d > 1.0)
        assert gate[k].reply == (V.DEFAULT_FALLBACK if d > 1.0 else txt)
    prompts = vectors.build_prompts(spark, small, template="{query}|{context}|{query}").collect()
    assert prompts and all(p.prompt.count("|") >= 2 for p in prompts)


def test_prompts_search_only_what_pending_questions_need(spark, small, monkeypatch):
    searched, search = [], V.nearest_context

    def noted(text_vectors, **options):
        searched.append({r.ref_id for r in text_vectors.where("kind = 'question'").select("ref_id").collect()})
        return search(text_vectors, **options)

    monkeypatch.setattr(V, "nearest_context", noted)
    prompts = {r.conv_id: r.prompt for r in vectors.build_prompts(spark, small, template="{context}").collect()}
    texts = {ref: text for _, (ref, _, text, _) in sorted(brute_nearest(small).items(), reverse=True)}
    assert searched[0] and searched[0] <= set(prompts)
    assert all(prompts[ref] == texts[ref] for ref in searched[0] & set(texts))


@pytest.mark.parametrize("scale", [1e-24, 1.0, 1e17])
def test_nearest_of_block_is_exact_at_any_length(scale):
    """Products in single precision only narrow the search: near copies and a shift far from zero don't mislead it."""
    random = np.random.default_rng(3)
    passages = np.round(random.normal(size=(300, 8)), 3) + 50
    questions = passages[random.permutation(300)[:80]] + random.normal(size=(80, 8)) * 1e-4
    passages[150:] = passages[:150] + 1e-5
    distances, found = V._nearest_of(questions * scale, passages * scale)
    want = np.sqrt(((questions[:, None] - passages) ** 2).sum(axis=2))
    assert (found == want.argmin(axis=1)).all()
    assert np.allclose(distances, want.min(axis=1) * scale, rtol=1e-6, atol=0)
