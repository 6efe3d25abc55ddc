"""Text columns and dictionary matching against plain-Python statements of the rules."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convoflow.functions import dictionary
from convoflow.plans import text
from tests.conftest import rows_of

NEIGHBOUR = re.compile(r"[a-zA-Z0-9가-힣]")


def _questions(folder):
    return [r for r in pq.read_table(f"{folder}/conv_log.parquet").to_pylist() if r["qa"] == "Q"]


def _tickers(folder, kind=None):
    rows = pq.read_table(f"{folder}/tickers.parquet").to_pylist()
    rows = [r for r in rows if all(v is not None for v in r.values())]
    if kind:
        rows = [r for r in rows if r["kind"] == kind]
    return sorted({r["ticker"] for r in rows})


def _word(ch):
    cat = unicodedata.category(ch)
    return ch == "_" or cat.startswith("L") or cat.startswith("N")


def brute_term_spans(t, term):
    if t is None:
        return None
    out, i = [], 0
    while True:
        j = t.find(term, i)
        if j < 0:
            return tuple(out)
        before = t[j - 1] if j > 0 else ""
        after = t[j + len(term)] if j + len(term) < len(t) else ""
        if (not before or not NEIGHBOUR.match(before)) and (not after or not NEIGHBOUR.match(after)):
            out.append((term, j, j + len(term)))
            i = j + len(term)
        else:
            i = j + 1


def brute_dictionary_spans(t, terms):
    if t is None:
        return None
    out, i = [], 0
    while i < len(t):
        hit = None
        for term in terms:
            if term and t.startswith(term, i):
                before = t[i - 1] if i > 0 else ""
                after = t[i + len(term)] if i + len(term) < len(t) else ""
                if not (before and _word(before)) and not (after and _word(after)):
                    hit = term
                    break
        if hit:
            out.append((hit, i, i + len(hit)))
            i += len(hit)
        else:
            i += 1
    return tuple(out)


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_term_spans(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = Counter((r["conv_id"], brute_term_spans(r["content"], "주가")) for r in _questions(folder))
    assert Counter(rows_of(text.term_spans(spark, folder))) == want


def test_term_spans_cases(spark):
    from pyspark.sql import functions as F

    from convoflow.functions.core import term_spans

    cases = ["ab ab ab", "😀ab", "xab ab", "ab", "", "abab"]
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "t string")
    got = [r[0] for r in df.select(term_spans(F.col("t"), "ab")).collect()]
    want = [brute_term_spans(c, "ab") for c in cases] + [None]
    assert [None if g is None else tuple((s.term, s.start, s.end) for s in g) for g in got] == want


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_dictionary_spans(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    terms = _tickers(folder)
    want = Counter((r["conv_id"], brute_dictionary_spans(r["content"], terms)) for r in _questions(folder))
    assert Counter(rows_of(text.dictionary_spans(spark, folder))) == want


def _terms(spark, terms):
    return spark.createDataFrame([(t,) for t in terms], "ticker string")


@pytest.mark.parametrize("size", [1, 2, 100])
def test_dictionary_parts_give_hand_worked_results(spark, size):
    def keep(rows):
        kept.append(1)
        return rows

    texts = ["acb", "c c", "ab abc", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    terms = _terms(spark, ["ab", "c", "abc", "c", None])
    kept = []
    counted = dictionary.count_patterns(rows, "t", terms, "n", keep, size).orderBy("i").collect()
    # "acb": removing "c" joins "a" and "b"; "c c": one name counts once; "ab abc": c, then the text has no abc left
    assert [r["n"] for r in counted] == [2, 1, 2, 0, 0]
    assert len(kept) == {1: 3, 2: 1, 100: 0}[size]
    spans = dictionary.dictionary_spans(rows, "t", terms, "s", keep, size).orderBy("i").collect()
    assert [None if r["s"] is None else [tuple(s) for s in r["s"]] for r in spans] == [
        [], [("c", 0, 1), ("c", 2, 3)], [("ab", 0, 2), ("abc", 3, 6)], [], None
    ]
    found = dictionary.contains_any(rows, "t", _terms(spark, ["zz", "ab", "q"]), "f", keep, size).orderBy("i").collect()
    assert [r["f"] for r in found] == [False, False, True, False, False]


def test_asked_stocks(spark, small):
    terms = _tickers(small)
    read = lambda name: pq.read_table(f"{small}/{name}.parquet").to_pylist()
    stock = {r["conv_id"] for r in read("stock_labels") if r["ensemble"] == "o"}
    clicked = {r["conv_id"] for r in read("click_flags") if r["clicked"] == "o"}
    found = {}
    for r in _questions(small):
        if r["content"] is None or r["conv_id"] not in stock | clicked:
            continue
        entries = {s[0] for s in brute_dictionary_spans(r["content"], terms)}
        stripped = re.sub(r"(뉴스|주식|정보|분석)(\n?)$", r"\2", r["content"], count=1)
        if len(r["content"].split()) == 1 and stripped in terms:
            entries.add(stripped)
        for entry in entries:
            found.setdefault((r["day"], entry), []).append((r["user_id"], r["conv_id"] in clicked))
    want = Counter((*k, len(v), len({u for u, _ in v}), sum(c for _, c in v)) for k, v in found.items())
    assert want and Counter(rows_of(text.asked_stocks(spark, small))) == want


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_contains_and_tokens(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    qs = _questions(folder)
    terms = ["주가", "배당", "ETF"]
    want = Counter(
        (r["conv_id"], None if r["content"] is None else tuple(bool(brute_term_spans(r["content"], t)) for t in terms))
        for r in qs
    )
    assert Counter(rows_of(text.contains_term(spark, folder))) == want

    def tokens(t):
        if t is None:
            return None
        return len([x for x in re.split("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", t) if x])

    want_tokens = Counter((r["conv_id"], tokens(r["content"]), None if r["content"] is None else tokens(r["content"]) == 1) for r in qs)
    assert Counter(rows_of(text.count_tokens(spark, folder))) == want_tokens


def test_normalize_text_example(spark):
    from pyspark.sql import functions as F

    from convoflow.functions.core import normalize_text

    df = spark.createDataFrame([("a\n \n\nb··c...",), ("x  \n\ty",), ("p \n\n q",)], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == ["a\n\nb c.", "x  \n\ty", "p \n\n q"]


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_ticker_lookup(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    terms = set(_tickers(folder))

    def strip(t):
        if t is None:
            return None
        return re.sub(r"(뉴스|주식|정보|분석)(\n?)$", r"\2", t, count=1)

    want = Counter((r["conv_id"], strip(r["content"]), strip(r["content"]) in terms) for r in _questions(folder))
    assert Counter(rows_of(text.ticker_lookup(spark, folder))) == want


def test_keyword_filter(spark, odd):
    qs = _questions(odd)
    kw = re.compile(r"(?<![\w])(테마주|관련주|급등주)(?![가-힣])")
    want = Counter((r["conv_id"], r["content"]) for r in qs if r["content"] is None or not kw.search(r["content"]))
    assert Counter(rows_of(text.drop_keywords_except(spark, odd))) == want
