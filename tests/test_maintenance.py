"""Repairs, purges and snapshots against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convoflow.plans import maintenance as MP
from convoflow.plans.store import seed_store
from convoflow.sources import snapshot as SN
from convoflow.schemas import CONV_LOG
from tests.conftest import rows_of

NORMAL = re.compile(r"^[0-9]{8}_[0-9]{5,}$")
LONG = re.compile(r"^[0-9]{8}_[^_]{11,}_[a-f0-9]+$")
KST = dt.timezone(dt.timedelta(hours=9))


def _log(folder):
    return pq.read_table(f"{folder}/conv_log.parquet").to_pylist()


def _local_text(t):
    k = t.astimezone(KST)
    frac = "" if k.microsecond == 0 else f".{k.microsecond:06d}"
    return k.strftime("%Y-%m-%dT%H:%M:%S") + frac + "+09:00"


def _md5(*parts):
    return hashlib.md5("_".join("None" if p is None else p for p in parts).encode()).hexdigest()


def brute_backfill(rows):
    stored = {r["hash_value"] for r in rows if r["hash_value"] is not None}
    given = set()
    out = {}
    for r in sorted((r for r in rows if r["hash_value"] is None), key=lambda r: r["conv_id"].encode()):
        cand = _md5(r["user_id"], r["content"], _local_text(r["date"]))
        free = cand not in stored and cand not in given
        if free:
            given.add(cand)
        out[r["conv_id"]] = (cand, free, _md5(r["user_id"], r["content"], _local_text(r["date"]), r["conv_id"]))
    return out


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_backfills(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = brute_backfill(_log(folder))
    skip = Counter(rows_of(MP.backfill_hash_skip(spark, folder)))
    assert skip == Counter((k, c, c if f else None) for k, (c, f, _) in want.items())
    salt = Counter(rows_of(MP.backfill_hash_salt(spark, folder)))
    assert salt == Counter((k, c, c if f else s) for k, (c, f, s) in want.items())
    fill_all = Counter(rows_of(MP.backfill_hash_all(spark, folder)))
    assert fill_all == Counter((k, c) for k, (c, _, _) in want.items())


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_cleanup_log(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = _log(folder)
    survivors = [r for r in rows if NORMAL.match(r["conv_id"]) or not LONG.match(r["conv_id"])]
    fills = brute_backfill(survivors)
    want = Counter()
    for r in survivors:
        h = r["hash_value"]
        if h is None and fills[r["conv_id"]][1]:
            h = fills[r["conv_id"]][0]
        want[(r["conv_id"], h)] += 1
    got = Counter(rows_of(MP.cleanup_log(spark, folder).select("conv_id", "hash_value")))
    assert got == want


def test_purge_from_drops_ids_and_labels(spark, small):
    store = seed_store(spark, small)
    before = store.read("conv_log").count()
    report = MP.purge(store, "20251001", execute=False)
    assert store.read("conv_log").count() == before and report.deleted > 0
    assert report.first_deleted == sorted(report.first_deleted) and len(report.first_deleted) == 5
    MP.purge(store, "20251001", execute=True)
    log = store.read("conv_log")
    assert log.where("conv_id >= '20251001_00000'").count() == 0
    assert log.count() == before - report.deleted
    labels = store.read("stock_labels").select("conv_id")
    gone = [r["conv_id"] for r in _log(small) if r["conv_id"] >= "20251001_00000"]
    assert labels.where(labels.conv_id.isin(gone)).count() == 0
    # emptied day partitions hold no rows
    assert log.where("day >= '20251002'").count() == 0


def test_drop_malformed_ids_policies(spark, odd):
    got = {r[0] for r in rows_of(MP.drop_malformed_ids(spark, odd).select("conv_id"))}
    want = {r["conv_id"] for r in _log(odd) if NORMAL.match(r["conv_id"]) or not LONG.match(r["conv_id"])}
    assert got == want


def test_snapshot_round_trip(spark, odd, tmp_path):
    # made-up rows for the test: tricky text values that default CSV options would damage
    extra = [
        ("x_1", dt.datetime(2025, 8, 1, 0, 0, 0, 123456), "Q", "", " a\tb ", None, "h", None, "20250801"),
        ("x_2", None, None, 'q"u,o\nte\r\n', "😀", "한글", None, "", None),
        ("x_3", dt.datetime(2025, 8, 1), "A", "\\N", "NULL", None, None, None, "20250801"),
    ]
    src = spark.read.schema(CONV_LOG).parquet(f"{odd}/conv_log.parquet").unionByName(spark.createDataFrame(extra, CONV_LOG))
    path = SN.write_snapshot(src, str(tmp_path / "snap"))
    back = SN.read_snapshot(spark, path, CONV_LOG)
    assert Counter(rows_of(back)) == Counter(rows_of(src))
