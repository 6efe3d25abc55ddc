"""Operators on pages, embeddings, chats and URLs against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from convoflow.llm import components, jobs, page_text, segmentations, url_filters, vector_search


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_articles_of_pages(spark, folder):
    from html import unescape

    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_texts(spark, folder).collect()
    assert {r["page_id"] for r in rows} == set(html)
    for r in rows:
        article = re.search("<article>(.*)</article>", html[r["page_id"]], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split())
        assert r["text"] == text and r["n_chars"] == len(text)


PAGE = """<html><head><title>no</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use the cookies and you are to agree with it in all of the ways.</div>
<main><h2>Short&nbsp;title</h2><p>One <b>bo</b>ld&amp;word<br>more</p><aside>The other one is not for you and it is not of this page at all, is it?</aside>
<form><p>Your name</p></form><p>End.</p><ul><li><a href="/x">Next page of it</a></li></ul><div id="comments"><p>First! This is a comment that has to go, as it is not of the author.</p></div></main>
<footer>(c)</footer><script>if (a < b) { "</p>" }</script></body></html>"""


def test_blocks_of_an_odd_page():
    assert page_text.main_text(PAGE) == "Short title One bold&word more End."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p></p>") == ""
    long = "This is the text of a page that has no article element, and it is as long as it has to be to count."
    nav = "<p><a href='/'>The home of it and all of the rest that there is to be seen in here</a></p>"
    assert page_text.main_text(f"{nav}<p>{long}</p><p>Short.</p>") == f"{long} Short."
    assert page_text.main_text("<p>only this") == "only this"


def test_unclosed_tags_take_no_longer_than_others():
    for part in ("<a ", "<div class='x' ", '<p title="', "<!-- ", "<script "):
        started = time.monotonic()
        page_text.main_text("<p>Text of the page.</p>" + part * (100_000 // len(part)))
        assert time.monotonic() - started < 5


def test_pages_with_nulls(spark):
    rows = page_text.extract(spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a  b</p>", "y")], "page_id long, url string, html string, text string")).collect()
    assert sorted((r["text"], r["n_chars"]) for r in rows) == [("", 0), ("a b", 3)]


def test_recall_of_nearest_vectors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    matrix, ids = np.array([r["embedding"] for r in table]), np.array([r["vec_id"] for r in table])
    got = defaultdict(list)
    for r in jobs.nearest_vectors(spark, folder).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    hits = total = 0
    for at in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((matrix - matrix[at]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, distance)) if k != at][:10]
        found = sorted(got[ids[at]])
        assert [f[0] for f in found] == list(range(1, len(order) + 1))
        assert all(math.isclose(s, distance[np.searchsorted(ids, v)], rel_tol=1e-12) for _, v, s in found)
        hits, total = hits + len({f[1] for f in found} & set(ids[order])), total + len(order)
    assert hits >= 0.9 * total


def test_leaves_split_the_space():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 8))
    tree = vector_search.grow(points, 50, rng)
    leaf = tree.leaf_of(points)
    assert np.bincount(leaf).max() <= 50 and len(set(leaf)) == tree.leaves
    near = vector_search.nearest_leaves(points[7], [tree], tree.leaves)
    assert near[0] == (0, leaf[7]) and len(set(near)) == tree.leaves


def test_vectors_with_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 0.0]) for k in range(40, 0, -1)] + [(0, [1.0, 1.0]), (100, [1.0, 0.0]), (200, None), (300, [0.0, 0.0]), (400, [nan, 1.0]), (500, [inf, 1.0]), (600, [None, 1.0]), (700, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = vector_search.search(table, "vec_id % 100 = 0").collect()
    by = {q: [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] for q in {r["query_id"] for r in got}}
    assert by == {0: list(range(1, 11)), 100: list(range(1, 11))}
    assert vector_search.search(table.limit(0), "vec_id % 100 = 0").count() == 0


@pytest.fixture(scope="module")
def segmenter():
    return segmentations.Segmenter(jobs.tokenizer_file(jobs.PIECE_MODEL_FILE))


def enumerated(segmenter, text: str) -> dict[tuple[int, ...], float]:
    """Every segmentation of a short text with its probability."""
    weight = {segmenter.model.id_to_piece(int(i)): (int(i), float(w)) for i, w in zip(segmenter.ids, segmenter.weights, strict=True)}
    seen, done, going = "\u2581" + text.replace(" ", "\u2581"), {}, [(0, (), 0.0)]
    while going:
        at, ids, p = going.pop()
        if at == len(seen):
            done[ids] = p
            continue
        going += [(end, (*ids, weight[seen[at:end]][0]), p + weight[seen[at:end]][1]) for end in range(at + 1, len(seen) + 1) if seen[at:end] in weight]
        if seen[at] not in weight:
            data = seen[at].encode()
            going.append((at + 1, (*ids, *(segmenter.byte + b for b in data)), p + segmenter.rare * len(data)))
    total = sum(map(math.exp, done.values()))
    return {k: math.exp(v) / total for k, v in done.items()}


@pytest.mark.parametrize("text", ["the tea", "ten", "a \U0001f600"])
def test_samples_follow_the_distribution(segmenter, text):
    exact = enumerated(segmenter, text)
    n = 6000
    one, two = segmenter.sample([text] * n, [str(k) for k in range(n)], 2)
    assert all(math.isclose(math.exp(p), exact[tuple(ids)], rel_tol=1e-6) for ids, p in zip(one.ids.to_pylist(), one.log_prob, strict=True))
    first, second = (Counter(map(tuple, drawn.ids.to_pylist())) for drawn in (one, two))
    assert all(a != b for a, b in zip(one.ids.to_pylist(), two.ids.to_pylist(), strict=True))
    for ids, p in exact.items():
        later = sum(q * p / (1 - q) for other, q in exact.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.025 and abs(second[ids] / n - later) < 0.025


def test_all_segmentations_are_drawn_once(segmenter):
    for text in ("ten", "a \U0001f600", "tea"):
        exact = enumerated(segmenter, text)
        drawn = segmenter.sample(["other words", text], ["k", "k"], len(exact) + 5)
        rows = [(ids, share) for d in drawn for at, ids, share in zip(d.text, d.ids.to_pylist(), d.inclusion, strict=True) if at == 1]
        assert sorted(tuple(ids) for ids, _ in rows) == sorted(exact) and all(share == 1.0 for _, share in rows)


def test_inclusion_weights_are_unbiased(segmenter):
    # A total over the drawn segmentations, each divided by its inclusion probability, estimates the total over all.
    exact = enumerated(segmenter, "the tea")
    n = 20000
    total = np.zeros(n)
    for drawn in segmenter.sample(["the tea"] * n, [str(k) for k in range(n)], 2):
        total[drawn.text] += np.exp(drawn.log_prob) / drawn.inclusion * [len(ids) for ids in drawn.ids.to_pylist()]
    assert abs(total.mean() - sum(p * len(ids) for ids, p in exact.items())) < 0.02


def test_segmentations_decode_to_their_text(segmenter):
    texts = ["Hello  world", "na\u00efve \u4e2d\u6587 \U0001f600 x", "", "one\ntwo", "word " * 50, "\u4e2d" * 3000, "a" * 3000]
    found = segmenter.sample(texts, ["k"] * len(texts), 3)
    assert [d.text.tolist() for d in found] == [[0, 1, 2, 3, 4, 5, 6], *[[0, 1, 3, 4, 6]] * 2]  # no piece joins two of the characters of text 5
    got = defaultdict(set)
    for d in found:
        for at, ids in zip(d.text, d.ids.to_pylist(), strict=True):
            assert segmenter.decode(ids) == texts[at]
            got[at].add(tuple(ids))
        assert ((d.inclusion >= 0) & (d.inclusion <= 1)).all()
    assert [len(got[k]) for k in range(len(texts))] == [3, 3, 1, 3, 3, 1, 3]
    # The other texts of a batch make no difference.
    for k, text in enumerate(texts):
        assert {tuple(ids) for d in segmenter.sample([text], ["k"], 3) for ids in d.ids.to_pylist()} == got[k]


def test_equal_words_share_their_part_of_the_lattice(segmenter, monkeypatch):
    sizes, build = [], segmenter.lattice
    monkeypatch.setattr(segmenter, "lattice", lambda points, *rest: sizes.append(len(points)) or build(points, *rest))
    texts = ["some words and more"] * 3 + ["more and some words", "words  ", " words", "  "]
    found = segmenter.sample(texts, [str(k) for k in range(len(texts))], 3)
    assert sizes == [len(" some words and more" + "  " + "  words" + "   ")]
    for k, text in enumerate(texts):
        got = [ids for d in found for at, ids in zip(d.text, d.ids.to_pylist(), strict=True) if at == k]
        assert got == [ids for d in segmenter.sample([text], [str(k)], 3) for ids in d.ids.to_pylist()]
        assert all("".join(map(segmenter.model.id_to_piece, ids)) == (" " + text).replace(" ", segmentations.SPACE) for ids in got)


def test_segmentations_of_rows(spark):
    rows = [(1, 0, None, 5), (1, 1, "", 5), (2, 0, "some text", 5), (2, 0, "some text", 5), (None, 3, "other text", 5)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, text string, sample int")
    path = jobs.tokenizer_file(jobs.PIECE_MODEL_FILE)
    got = segmentations.sampled_segmentations(table, ["conv_id", "turn"], path).collect()
    assert Counter((r["conv_id"], r["turn"]) for r in got) == {(1, 0): 1, (1, 1): 1, (2, 0): 6, (None, 3): 3}
    assert len({(r["sample"], tuple(r["ids"])) for r in got if r["conv_id"] == 2}) == 3
    assert segmentations.sampled_segmentations(table.limit(0), ["conv_id", "turn"], path).count() == 0


def test_segmentations_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = defaultdict(set)
    model = segmentations.segmenter(jobs.tokenizer_file(jobs.PIECE_MODEL_FILE))
    for r in jobs.document_segmentations(spark, folder).toLocalIterator():
        assert model.decode(r["ids"]) == texts[r["doc_id"]]
        got[r["doc_id"]].add(r["sample"])
    assert set(got) == set(texts) and max(map(len, got.values())) == 3


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.org", "block", day(10)), ("bad.org", "allow", day(20)), ("bad.org", "block", day(20)), ("bad.org", "remove", day(30)), ("ok.bad.org", "allow", day(12)),
               ("mixed.org/ads", "block", day(0)), ("BAD.org.", "block", day(5)), (None, "block", day(0)), ("x.org", "block", None)]
    urls = ["http://bad.org/a", "https://www.bad.org:8080/", "http://ok.bad.org", "http://notbad.org/", "http://mixed.org/ads/1?x=/y", "http://mixed.org/adsense", "//u@BAD.org./x", None, "nonsense", "http://x.org/"]
    captures = [(k, url, day(n)) for k, (url, n) in enumerate(itertools.product(urls, (0, 5, 11, 15, 25, 30)))] + [(999, "http://bad.org", None)]
    got = {r["key"]: r["blocked"] for r in url_filters.judged(
        spark.createDataFrame(captures, "key long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "target string, action string, listed_at timestamp"), "key").collect()}

    def expected(url, at):
        if not url or not at:
            return False
        bad = day(5) <= at < day(30)
        return {urls[0]: bad, urls[1]: bad, urls[2]: bad and at < day(12), urls[4]: True, urls[6]: bad}.get(url, False)

    assert got == {k: expected(url, at) for k, url, at in captures}


def test_components(spark):
    rng = np.random.default_rng(8)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(1000 + k, 1001 + k) for k in range(40)]
    root = {x: x for link in links for x in link}
    for _ in range(100):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in root.items() if sum(r == q for q in root.values()) > 1}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
