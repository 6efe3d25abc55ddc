"""Repairs of several tables in one step, against plain Python over whole tables and rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from convoflow import files
from convoflow.plans import maintenance, repairs
from convoflow.plans.store import LogStore, extended_store, materialise, seed_store
from convoflow.schemas import CLICK_FLAGS, CONV_LOG, STOCK_LABELS
from convoflow.sources import snapshot
from convoflow.sources.tables import Tables

CUTOFF = "20250917_00000"
LABELS = ("stock_labels", "click_flags")


def plain(df):
    return [r.asDict() for r in df.collect()]


def counted(rows):
    return Counter(tuple(r.values()) for r in rows)


def message(r):
    return r["user_id"], r["content"], r["date"]


def store_of(spark, tmp_path, log, labels=(), flags=()):
    store = LogStore(spark, str(tmp_path / "log"))
    for name, rows, schema in (("conv_log", log, CONV_LOG), ("stock_labels", labels, STOCK_LABELS), ("click_flags", flags, CLICK_FLAGS)):
        store.create(name, spark.createDataFrame(list(rows), schema))
    return store


def row(conv_id, content="text", qa="Q", hash_value=None, hash_ref=None, user="u", minute=0):
    return conv_id, dt.datetime(2025, 9, 20, 3, minute), qa, content, user, None, hash_value, hash_ref, conv_id[:8]


def test_reload_writes_only_the_messages_that_it_stores(spark, small, monkeypatch):
    """Served messages that the log keeps are told by their fingerprints, not written out first."""
    written = {}

    def noted(spark, df, label):
        rows = materialise(spark, df, label)
        written[label] = rows.count()
        return rows

    monkeypatch.setattr(repairs, "materialise", noted)
    report = repairs.reload(extended_store(spark, small), Tables(spark, small).feed_records, execute=True)
    assert written.pop("feed-checked") > 0
    assert sum(written.values()) == report.reloaded + report.unserved.count()


# ---------------------------------------------------------------- copies
def merged(log):
    """The remaining rows, and the survivor of every deleted id."""
    groups = defaultdict(list)
    for r in log:
        groups[message(r)].append(r)
    kept, instead, moved = [], {}, defaultdict(set)
    for rows in groups.values():
        rows.sort(key=lambda r: (r["hash_value"] is None, r["conv_id"]))
        kept.append(dict(rows[0]))
        for r in rows[1:]:
            instead[r["conv_id"]] = rows[0]["conv_id"]
            if r["hash_value"]:
                moved[r["hash_value"]].add(rows[0]["hash_value"])
    left = {r["hash_value"] for r in kept}
    for r in kept:
        if r["hash_ref"] in moved and r["hash_ref"] not in left:
            r["hash_ref"] = min(moved[r["hash_ref"]])
    return kept, instead


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_merge_copies(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    tables = Tables(spark, folder)
    before = plain(tables.conv_log)
    kept, instead = merged(before)
    store = extended_store(spark, folder)
    report = repairs.merge(store, execute=True)
    after = plain(store.read("conv_log"))
    assert counted(after) == counted(kept) and report.deleted == len(instead) and report.groups == len(set(instead.values()))
    for name in LABELS:
        old, new = plain(getattr(tables, name)), plain(store.read(name))
        had = {r["conv_id"] for r in old}
        assert {r["conv_id"] for r in new} == {instead.get(i, i) for i in had}
        assert counted([r for r in new if r["conv_id"] in had]) == counted([r for r in old if r["conv_id"] not in instead])
    restored = snapshot.read_snapshot(spark, report.backup["conv_log"], CONV_LOG)
    assert counted(plain(restored)) == counted(before)
    assert repairs.merge(store, execute=True).deleted == 0


def test_references_follow_the_survivor(spark, tmp_path):
    log = [
        row("20250920_00001", hash_value="b"), row("20250920_00002", hash_value="a"), row("20250920_00003"),
        row("20250921_00001", "answer", "A", "c", hash_ref="a"), row("20250921_00002", None), row("20250921_00003", "None"), row("20250921_00004", None),
    ]
    labels = [("20250920_00003", "x", None, None), ("20250920_00002", "o", None, None), ("20250921_00004", "o", None, None), ("20250921_00002", "x", None, None)]
    store = store_of(spark, tmp_path, log, labels)
    assert repairs.merge(store).deleted == 3 and store.read("conv_log").count() == len(log)
    assert repairs.merge(store, execute=True).references == 1
    refs = {r["conv_id"]: r["hash_ref"] for r in plain(store.read("conv_log"))}
    assert refs == {"20250920_00001": None, "20250921_00001": "b", "20250921_00002": None, "20250921_00003": None}
    assert {r["conv_id"]: r["ensemble"] for r in plain(store.read("stock_labels"))} == {"20250920_00001": "o", "20250921_00002": "x"}


# ---------------------------------------------------------------- references
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_relink_answers(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    log = plain(maintenance.cleanup_log(spark, folder))
    known, by_record = set(), defaultdict(set)
    for r in log:
        if r["qa"] == "Q" and r["hash_value"] is not None:
            known.add(r["hash_value"])
            by_record[r["user_id"], r["date"]].add(r["hash_value"])
    expected = {}
    for r in log:
        if r["qa"] == "A" and r["hash_ref"] not in known:
            found = by_record[r["user_id"], r["date"]]
            expected[r["conv_id"]] = (r["hash_ref"], *((*found, True) if len(found) == 1 else (r["hash_ref"], False)))
    got = {r["conv_id"]: (r["old_ref"], r["hash_ref"], r["linked"]) for r in plain(repairs.relink_answers(spark, folder))}
    assert got == expected


def test_links_are_written_once(spark, tmp_path):
    log = [row("20250920_00001", hash_value="q1"), row("20250920_00002", "a", "A", "a1"), row("20250920_00003", "b", "A", "a2", hash_ref="lost", minute=1), row("20250921_00001", "c", "A", "a3", hash_ref="q1", minute=2)]
    store = store_of(spark, tmp_path, log)
    assert {r["conv_id"]: r["linked"] for r in plain(repairs.relink(store, execute=True))} == {"20250920_00002": True, "20250920_00003": False}
    assert {r["conv_id"]: r["hash_ref"] for r in plain(store.read("conv_log"))} == {"20250920_00001": None, "20250920_00002": "q1", "20250920_00003": "lost", "20250921_00001": "q1"}
    assert [r["linked"] for r in plain(repairs.relink(store, execute=True))] == [False]


# ---------------------------------------------------------------- snapshots
def test_restore_of_old_snapshots(spark, tmp_path):
    text = ' a "quoted", text\nwith\r\n lines '
    log = [row("20250920_00001", text, hash_value="q"), row("20250920_00002", ""), row("20250921_00001", None, "A", "h", "q"), row("20250922_00001")]
    store = store_of(spark, tmp_path, log[3:])
    full = spark.createDataFrame(log, CONV_LOG)
    old = snapshot.write_snapshot(full.where("day <= '20250920'").drop("hash_ref", "hash_value", "day"), str(tmp_path / "old"))
    new = snapshot.write_snapshot(full.where("day > '20250920'"), str(tmp_path / "new"))
    labels = snapshot.write_snapshot(spark.createDataFrame([(r[0], "o", None, None) for r in log], STOCK_LABELS), str(tmp_path / "labels"))
    bad = snapshot.write_snapshot(full.drop("tenant_id"), str(tmp_path / "bad"))
    with pytest.raises(ValueError, match="tenant_id"):
        repairs.restore(store, [old, bad])
    assert store.read("conv_log").count() == 1
    report = repairs.restore(store, [old, new], {"stock_labels": [labels]})
    assert (report.restored, report.skipped) == (3, 1)
    expected = [(*r[:6], None, *r[7:]) if r[0] < "20250921" else r for r in log]
    assert Counter(tuple(r) for r in store.read("conv_log").collect()) == Counter(expected)
    assert sorted(r["conv_id"] for r in plain(store.read("stock_labels"))) == sorted(r[0] for r in log[:3])
    assert repairs.restore(store, [old, new], {"stock_labels": [labels]}).restored == 0


# ---------------------------------------------------------------- the store
def test_a_stop_before_the_commit_changes_nothing(spark, small, monkeypatch):
    store = seed_store(spark, small)
    before = {name: counted(plain(store.read(name))) for name in ("conv_log", *LABELS)}

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(files, "put_text", stop)
    for job in (lambda: repairs.reload(store, Tables(spark, small).feed_records, execute=True), lambda: repairs.merge(store, execute=True)):
        with pytest.raises(OSError):
            job()
        other = LogStore(spark, store.root)
        assert {name: counted(plain(other.read(name))) for name in before} == before


def test_emptied_days_are_gone(spark, small):
    store = seed_store(spark, small)  # made here, so the purge may delete its folders
    maintenance.purge(store, "20250917", execute=True)
    days = {n.removeprefix("day=") for n in files.names(spark, f"{store.root}/conv_log") if n.startswith("day=")}
    assert days and max(days) < "20250917"
    assert set(LogStore(spark, store.root).read("conv_log").select("day").distinct().toPandas()["day"]) == days
    store.append("conv_log", spark.createDataFrame([row("20250920_00001")], CONV_LOG))
    assert store.read("conv_log").where("day = '20250920'").count() == 1
