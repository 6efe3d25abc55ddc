"""Conversations, rising stocks, help gaps and doubtful labels against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from convoflow.operators import ml, usage
from convoflow.plans import audit, models, text, vectors
from convoflow.schemas import CONV_LOG, STOCK_LABELS
from convoflow.sources.tables import Tables
from tests.conftest import rows_of

KST = dt.timedelta(hours=9)
T0 = dt.datetime(2025, 9, 20, 14, 45)


def plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def logged(spark, *rows):
    """Messages made up for the test: (id, minutes after T0, role, text, user)."""
    full = [(i, T0 + dt.timedelta(minutes=m), qa, content, user, None, None, None, "20250920") for i, m, qa, content, user in rows]
    return spark.createDataFrame(full, CONV_LOG)


# ---------------------------------------------------------------- conversations
@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("minutes", [0, 30, 100_000])
def test_user_sessions(request, spark, folder_name, minutes):
    folder, gap = request.getfixturevalue(folder_name), dt.timedelta(minutes=minutes)
    t = Tables(spark, folder)
    stock = {r["conv_id"] for r in plain(t.stock_labels) if r["ensemble"] == "o"}
    by_user = defaultdict(list)
    for r in plain(t.conv_log):
        if r["user_id"] != "UNKNOWN":
            by_user[r["user_id"]].append(r)
    want = []
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["date"])
        sessions = [[rows[0]]]
        for r in rows[1:]:
            if r["date"] - sessions[-1][-1]["date"] > gap:
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            asked = [r["conv_id"] for r in s if r["qa"] == "Q"]
            want.append((user, s[0]["date"], s[-1]["date"], len(s), len(asked), sum(i in stock for i in asked)))
    assert Counter(rows_of(audit.user_sessions(spark, folder, gap))) == Counter(want)


def test_a_pause_as_long_as_the_gap_does_not_end_a_conversation(spark):
    log = logged(spark, ("a", 0, "Q", "x", "u"), ("b", 30, "A", "x", "u"), ("c", 60, "Q", "x", "u"), ("d", 91, "Q", None, "u"), ("e", 0, "Q", "x", "UNKNOWN"))
    found = rows_of(usage.user_sessions(log, spark.createDataFrame([("c", "o", None, None), ("c", "o", "o", None)], STOCK_LABELS)))
    assert sorted(r[3:] for r in found) == [(1, 1, 0), (3, 2, 1)]


# ---------------------------------------------------------------- stocks
def test_rising_stocks(spark, small):
    t = Tables(spark, small)
    log = {r["conv_id"]: r for r in plain(t.conv_log)}
    spans = {r["conv_id"]: r["spans"] or [] for r in plain(text.dictionary_spans(spark, small))}
    hits = {r["conv_id"]: r["stripped"] for r in plain(text.ticker_lookup(spark, small)) if r["hit"]}
    about = {r["conv_id"] for r in plain(t.stock_labels) if r["ensemble"] == "o"} | {r["conv_id"] for r in plain(t.click_flags) if r["clicked"] == "o"}
    used = defaultdict(Counter)
    for i, found in spans.items():
        content = log[i]["content"]
        pairs = {(c["term"], n["term"]) for n in found for c in found if content[n["end"] : c["start"]] == "(KR:" and content[c["end"] : c["end"] + 1] == ")"}
        for code, name in pairs:
            used[code][name] += 1
    names = {code: min(found, key=lambda n: (-found[n], n.encode())) for code, found in used.items()}
    assert names

    def day(r):
        return (r["date"] + KST).date()

    asked = Counter()
    for i in about & set(spans):
        terms = {s["term"] for s in spans[i]}
        if i in hits and len(log[i]["content"].split()) == 1:
            terms.add(hits[i])
        asked.update((day(log[i]), stock) for stock in {names.get(x, x) for x in terms})
    first, per_day = min(map(day, log.values())), defaultdict(list)
    for (d, stock), n in asked.items():
        if d >= first + dt.timedelta(days=7):
            per_day[d].append((stock, n, sum(asked[d - dt.timedelta(days=k), stock] for k in range(1, 8))))
    want = []
    for d, rows in per_day.items():
        rows.sort(key=lambda r: (r[2] - 7 * r[1], r[0].encode()))
        want += [(f"{d:%Y%m%d}", *r, k + 1) for k, r in enumerate(rows)]
    assert want and Counter(rows_of(text.rising_stocks(spark, small))) == Counter(want)


# ---------------------------------------------------------------- help centre
def test_help_gaps(spark, small):
    log = {r["conv_id"]: r for r in plain(Tables(spark, small).conv_log) if r["qa"] == "Q" and r["content"] is not None}
    distance = {}
    for r in sorted(plain(vectors.nearest_context(spark, small)), key=lambda r: r["vec_id"]):
        distance.setdefault(r["ref_id"], r["distance"])
    groups = defaultdict(list)
    for i in distance.keys() & log.keys():
        groups[unicodedata.normalize("NFC", re.sub(r"\s+", " ", log[i]["content"]).strip())].append((distance[i], log[i]["user_id"]))
    want = {}
    for question, rows in groups.items():
        if far := [r for r in rows if r[0] > 5.0]:
            want[question] = (len(rows), len(far), len({u for _, u in far}), pytest.approx(sum(d for d, _ in far) / len(far)))
    found = {r[0]: r[1:] for r in rows_of(vectors.help_gaps(spark, small))}
    assert want and found == want


def test_questions_that_differ_in_form_only_are_one(spark):
    log = logged(spark, ("a", 0, "Q", " 주가　알림\n", "u"), ("b", 1, "Q", unicodedata.normalize("NFD", "주가 알림"), "v"), ("c", 2, "Q", "주가​알림", "v"))
    near = spark.createDataFrame([(1, "a", 6.0), (2, "a", 1.0), (3, "b", 8.0), (4, "c", 5.0), (5, "gone", 9.0)], "vec_id long, ref_id string, distance double")
    assert rows_of(usage.help_gaps(log, near, 5.0)) == [("주가 알림", 2, 2, 2, 7.0)]


# ---------------------------------------------------------------- doubtful labels
def test_suspect_labels(spark, small):
    rows = plain(models.training_set(spark, small))
    found = plain(models.suspect_labels(spark, small))
    assert Counter((r["conv_id"], r["label"]) for r in found) == Counter((r["conv_id"], r["label"]) for r in rows)
    texts, by_text = {r["conv_id"]: r["text"] for r in rows}, defaultdict(set)
    for r in found:
        assert 0 <= r["p_stock"] <= 1 and r["suspect"] == ((r["p_stock"] >= 0.5) != (r["label"] == "stock"))
        by_text[texts[r["conv_id"]]].add(r["p_stock"])
    assert all(len(p) == 1 for p in by_text.values())
    majority = max(Counter(r["label"] for r in rows).values())
    assert sum(not r["suspect"] for r in found) > majority


def test_a_text_does_not_vouch_for_itself(spark):
    schema = "conv_id string, text string, label string"
    alone = spark.createDataFrame([("a", "삼성 주가", "stock"), ("b", "삼성 주가", "nstock")], schema)
    assert sorted(rows_of(ml.suspect_labels(alone))) == [("a", "stock", 0.5, False), ("b", "nstock", 0.5, True)]
    one_sided = [(f"n{k}", f"로그인 문의 {k}", "nstock") for k in range(20)] + [("s", "로그인 오류", "stock")]
    found = {r[0]: r for r in rows_of(ml.suspect_labels(spark.createDataFrame(one_sided, schema)))}
    assert found["s"][3] and len(found) == 21
