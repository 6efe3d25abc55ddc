"""Reports on the feed, the labels and the exports, against plain Python or rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from convoflow.functions.core import one_json_value
from convoflow.plans import feed, maintenance, text
from tests.conftest import rows_of
from tests.test_feed_parsing import _records
from tests.test_ingest import _instant

KST = dt.timedelta(hours=9)


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _plain(instant):
    return instant.replace(tzinfo=None)


def test_one_json_value(spark):
    cases = {
        '{"a": 1}': True, ' {"a": [1, 2]} \n': True, "[]": True, '{"a": 1} xx': False, '{"a": 1}{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False, '{"a": 1}] xx': False, "{'a': 1}": False, '{"a": ': False, "": False, None: False,
    }
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    assert [r[0] for r in df.select(one_json_value("t")).collect()] == list(cases.values())


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_feed_reject_report(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    records, rejected = Counter(), Counter()
    fetched = {k: f"{_plain(r['fetched_at']) + KST:%Y%m%d}" for k, r in _records(folder).items()}
    for fetch_id, pos, status in rows_of(feed.validate_records(spark, folder)):
        day = fetched[fetch_id, pos]
        records[day] += 1
        if status != "ok":
            rejected[day, status] += 1
    want = Counter((day, status, n, records[day]) for (day, status), n in rejected.items())
    assert want and Counter(rows_of(feed.feed_reject_report(spark, folder))) == want


def test_late_records(spark, small):
    records, first = _records(small), {}
    for m in sorted(feed.explode_qa(spark, small).where("qa = 'Q'").collect(), key=lambda m: (m["fetch_id"], m["pos"])):
        first.setdefault(m["hash_value"], (_plain(_instant(m["date_text"])), records[m["fetch_id"], m["pos"]]))
    delays, total = defaultdict(list), Counter()
    for instant, record in first.values():
        day = f"{instant + KST:%Y%m%d}"
        total[day] += 1
        if instant < _plain(record["from_utc"]):
            delays[day].append((_plain(record["fetched_at"]) - instant).total_seconds() / 3600)
    got = {r["day"]: r for r in feed.late_records(spark, small).collect()}
    assert got and got.keys() == delays.keys()
    for day, late in delays.items():
        assert (got[day]["records"], got[day]["late"]) == (total[day], len(late))
        assert math.isclose(got[day]["avg_delay_hours"], sum(late) / len(late))
        assert math.isclose(got[day]["max_delay_hours"], max(late))


def test_feed_gaps(spark, tmp_path):
    def at(day, hour=0):
        return dt.datetime(2025, 8, day, hour, tzinfo=dt.timezone.utc)

    # Made-up answers: the days 1 to 5 of two tenants.
    answers = [
        ("a", at(1), at(2), at(2, 1), 200, "[]"),
        ("a", at(2), at(3), at(2, 20), 200, '[{"Q": "x"}]'),  # asked before the day was over
        ("a", at(3), at(4), at(4, 1), 500, "[]"),
        ("a", at(3), at(4), at(4, 2), 200, '[{"Q": "x"'),
        ("a", at(5), at(6), at(6, 1), None, None),
        ("a", at(5), at(6), at(6, 2), 200, ' [\n{"Q": "x"}]\n'),
        ("b", at(1), at(3), at(3), 200, "[1]"),  # covers two days
        ("b", at(3, 1), at(4), at(4, 1), 200, "[]"),  # not a whole day
        ("b", at(4), at(5), at(5), 200, '{"error": 1}'),
        ("b", at(5), at(6), at(6), 200, "[] x"),
    ]
    names = ["tenant", "from_utc", "to_utc", "requested_at", "status", "body"]
    stamp = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("tenant", pa.string()), *((n, stamp) for n in names[1:4]), ("status", pa.int32()), ("body", pa.string())])
    table = pa.Table.from_pylist([dict(zip(names, a, strict=True)) for a in answers], schema=schema)
    pq.write_table(table.append_column("response_id", pa.array(range(len(answers)), pa.int64())), tmp_path / "feed_responses.parquet")
    day = lambda d: dt.date(2025, 8, d)
    assert sorted(rows_of(feed.feed_gaps(spark, str(tmp_path)))) == [
        ("a", day(2), "early"), ("a", day(3), "failed"), ("a", day(4), "never"),
        ("b", day(3), "never"), ("b", day(4), "failed"), ("b", day(5), "failed"),
    ]


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_cleanup_makes_the_listed_changes(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    changes = {r["conv_id"]: r for r in maintenance.cleanup_changes(spark, folder).collect()}
    after = {r["conv_id"]: r["hash_value"] for r in maintenance.cleanup_log(spark, folder).collect()}
    for row in _read(folder, "conv_log"):
        key, change = row["conv_id"], changes.pop(row["conv_id"], None)
        if key not in after:
            assert change["action"] == "delete" and change["new_hash"] is None
        elif row["hash_value"] is not None:
            assert change is None and after[key] == row["hash_value"]
        else:
            assert change["action"] == ("skip" if after[key] is None else "fill") and change["new_hash"] == after[key]
    assert not changes
