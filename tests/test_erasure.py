"""New ids, erasure and reconciliation over several tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from convoflow.operators import erasure
from convoflow.operators import repairs as R
from convoflow.plans import feed, repairs
from convoflow.plans.store import LogStore, extended_store
from convoflow.schemas import TABLES
from convoflow.sources import snapshot
from convoflow.sources.tables import Tables
from tests.conftest import rows_of

KST = dt.timedelta(hours=9)
REGULAR = re.compile(r"[0-9]{8}_[0-9]{5,}")
ERASED = [*repairs.ID_COLUMNS, "feed_records", "file_log_rows", "feed_responses"]


def plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def tables_of(store, names):
    return {name: Counter(rows_of(store.read(name))) for name in names}


# ---------------------------------------------------------------- new ids
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_renumber(request, spark, folder_name):
    folder, columns = request.getfixturevalue(folder_name), repairs.ID_COLUMNS
    before = {name: plain(getattr(Tables(spark, folder), name)) for name in columns}
    store = extended_store(spark, folder, list(columns))
    unchanged = tables_of(store, columns)
    top, odd, want = defaultdict(int), [], {}
    for name, rows in before.items():
        for r in rows:
            value = r[columns[name]]
            if r.get("kind", "question") == "question" and value and REGULAR.fullmatch(value):
                top[value[:8]] = max(top[value[:8]], int(value[9:]))
    odd = sorted((r["date"], r["conv_id"].encode(), r["conv_id"]) for r in before["conv_log"] if not REGULAR.fullmatch(r["conv_id"]))
    for date, _, old in odd:
        day = f"{date + KST:%Y%m%d}"
        top[day] += 1
        want[old] = f"{day}_{top[day]:05d}"
    assert want and dict(rows_of(repairs.renumber(store).ids)) == want
    assert tables_of(store, columns) == unchanged

    report = repairs.renumber(store, execute=True)
    assert dict(rows_of(report.ids)) == want
    for name, column in columns.items():
        for r in before[name]:
            if r.get("kind", "question") == "question" and r[column] in want:
                r[column] = want[r[column]]
                if name == "conv_log":
                    r["day"] = r["conv_id"][:8]
        expected = spark.createDataFrame([tuple(r.values()) for r in before[name]], TABLES[name])
        assert Counter(rows_of(store.read(name))) == Counter(rows_of(expected)), name
        assert Counter(rows_of(snapshot.read_snapshot(spark, report.backup[name], TABLES[name]))) == unchanged[name]
    assert repairs.renumber(store, execute=True).ids.isEmpty()


# ---------------------------------------------------------------- erasure
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_forget(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    store = extended_store(spark, folder, ERASED)
    before = {name: plain(store.read(name)) for name in ERASED}
    unchanged = tables_of(store, ERASED)
    n = Counter(r["user_id"].strip() for r in before["conv_log"] if r["user_id"].strip() not in ("UNKNOWN", ""))
    user = min(n, key=lambda u: (-n[u], u.encode()))
    own = {r["conv_id"] for r in before["conv_log"] if r["user_id"].strip() == user}

    def gone(name, r):
        if name == "feed_records":
            try:
                record = json.loads(r["raw"])
            except ValueError:
                return user in r["raw"]
            return isinstance(record, dict) and str(record.get("user_id")).strip() == user
        column = repairs.ID_COLUMNS.get(name)
        named = column and r[column] in own and r.get("kind", "question") == "question"
        return bool(named) or (r.get("user_id") or "").strip() == user

    deleted = {name: sum(gone(name, r) for r in before[name]) for name in ERASED[:-1]}
    want = {(name, d, len(before[name]) - d) for name, d in deleted.items()}
    assert own and set(rows_of(repairs.forget(store).counts)) == want
    assert tables_of(store, ERASED) == unchanged

    assert set(rows_of(repairs.forget(store, [f" {user} "], execute=True).counts)) == want
    for name in deleted:
        kept = spark.createDataFrame([tuple(r.values()) for r in before[name] if not gone(name, r)], TABLES[name])
        assert Counter(rows_of(store.read(name))) == Counter(rows_of(kept)), name
    assert not any(user in (r["body"] or "") for r in plain(store.read("feed_responses")))
    assert all(r[1] == 0 for r in rows_of(repairs.forget(store, [user], execute=True).counts))


def test_records_are_cut_out_of_answers():
    """The answers are made up for the test."""
    mine, other = '{"user_id": " u1 ", "Q": "a, [b]"}', '{"Q":"1.50", "n": 1.50,"user_id":"u2"}'
    cases = {
        f"[{mine}]": "[]",
        f" [ {other} , {mine}, {other}] ": f" [ {other}, {other}] ",
        f"[{other},{mine}": f"[{other}",
        f'[{mine},{other},{{"user_id": "u1", "Q": "cut o': f"[{other},",
        '{"error": "u1 is blocked"}': "",
        f"[{other}]": f"[{other}]",
        '[{"user_id": "\\u0075\\u0031"}, null]': "[ null]",
        "": "",
        "[]": "[]",
    }
    assert {body: erasure.cut_records(body, {"u1"}) for body in cases} == cases


def test_a_blank_user_is_refused(spark, small):
    with pytest.raises(ValueError):
        repairs.forget(extended_store(spark, small, ERASED), [" "])


def test_folders_with_erased_rows_are_named(spark, small, tmp_path):
    first = LogStore(spark, str(tmp_path / "log"))
    for name in ERASED:
        first.create(name, getattr(Tables(spark, small), name))
    later = LogStore(spark, first.root)
    left = repairs.forget(later, execute=True).left_on_disk
    assert f"{first.root}/feed_records" in left and any(f"{first.root}/conv_log/day=" in folder for folder in left)


# ---------------------------------------------------------------- reconciliation
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_reconcile_log(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    log = plain(Tables(spark, folder).conv_log)
    times = {(r["fetch_id"], r["pos"]): r["instant"] for r in plain(feed._messages(spark, folder).select("fetch_id", "pos", "instant"))}
    served = {}
    for r in plain(feed.explode_qa(spark, folder)):
        served[r["hash_value"]] = (r["user"], r["content"], times[r["fetch_id"], r["pos"]])
    hashes, messages = {r["hash_value"] for r in log}, {(r["user_id"], r["content"], r["date"]) for r in log}
    days = defaultdict(Counter)
    for h, message in served.items():
        kind = "stored" if h in hashes else "other_hash" if message in messages else "missing"
        days[f"{message[2] + KST:%Y%m%d}"].update([kind, "served"])
    known = set(served.values())
    for r in log:
        if r["hash_value"] not in served and (r["user_id"], r["content"], r["date"]) not in known:
            days[f"{r['date'] + KST:%Y%m%d}"]["gone"] += 1
    want = {(day, *(n[k] for k in ("served", "stored", "other_hash", "missing", "gone"))) for day, n in days.items()}
    assert want and set(rows_of(repairs.reconcile_log(spark, folder))) == want


def test_one_instant_in_two_spellings_is_other_hash(spark):
    at = dt.datetime(2025, 9, 20, 15, 30)
    log = spark.createDataFrame([("a", at, "Q", None, "u", None, "h1", None, "20250921"), ("b", at, "Q", "x", "u", None, None, None, "20250921"), ("c", at, "Q", "x", "v", None, None, None, "20250921")], TABLES["conv_log"])
    messages = spark.createDataFrame([("h2", "u", None, at, "20250921"), ("h3", "u", "x", at, "20250921"), ("h4", "u", "", at, "20250921")], "hash_value string, user string, content string, instant timestamp, day string")
    assert rows_of(R.reconciled(messages, log)) == [("20250921", 3, 0, 2, 1, 1)]


def test_long_answers_reach_python_in_small_groups(spark):
    """A column batch would hold thousands of answers at a time, each of which can be very long."""
    # made up for the test
    body = '[{"user_id": "gone", "Q": "x"}, {"user_id": "stays", "Q": "y"}]'
    answers = spark.createDataFrame([(1, body), (2, "[]"), (3, None)], "response_id int, body string")
    cut = erasure.without_records(answers, ["gone"])
    assert "ArrowEvalPython" not in cut._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows_of(cut)) == [(1, '[ {"user_id": "stays", "Q": "y"}]', True), (2, "[]", False), (3, None, False)]
