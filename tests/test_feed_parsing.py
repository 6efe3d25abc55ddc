"""Feed parsing, validation statuses and the ordered union against plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convoflow.plans import feed
from convoflow.sources.feed import parse_feed
from tests.conftest import rows_of
from tests.test_ingest import _instant, _text

REQUIRED = ["Q", "A", "date", "user_id"]


def _records(folder):
    recs = {}
    for r in pq.read_table(f"{folder}/feed_records.parquet").to_pylist():
        recs.setdefault((r["fetch_id"], r["pos"]), r)
    return recs


def _obj(raw):
    try:
        o = json.loads(raw)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_parse_and_validate(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    want_parse, want_status = Counter(), Counter()
    for (fid, pos), r in _records(folder).items():
        o = _obj(r["raw"])
        if o is None:
            want_parse[(fid, pos, r["tenant"], False, None, None, None, None, None, None)] += 1
            want_status[(fid, pos, "bad_json")] += 1
            continue
        missing = tuple(k for k in REQUIRED if k not in o)
        vals = [_text(o.get(k)) for k in ["Q", "A", "date", "user_id", "tenant_id"]]
        want_parse[(fid, pos, r["tenant"], True, missing, *vals)] += 1
        if missing:
            status = "missing_keys"
        elif not isinstance(o["date"], str) or _instant(o["date"]) is None:
            status = "bad_date"
        else:
            status = "ok"
        want_status[(fid, pos, status)] += 1
    assert Counter(rows_of(feed.parse_feed(spark, folder))) == want_parse
    assert Counter(rows_of(feed.validate_records(spark, folder))) == want_status


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_union_feeds_order(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    tenants = ["retail", "pro"]
    recs = [r for r in _records(folder).values() if r["tenant"] in tenants]
    recs.sort(key=lambda r: (r["from_utc"], tenants.index(r["tenant"]), r["fetch_id"], r["pos"]))
    want = Counter((r["fetch_id"], r["pos"], r["tenant"], i + 1) for i, r in enumerate(recs))
    assert Counter(rows_of(feed.union_feeds(spark, folder))) == want


def test_keys_of_a_record_are_parsed_once(spark):
    """However many required keys are looked for, and also for texts that are no record."""
    # records made up for this test
    given = {
        None: (False, None),
        "": (False, None),
        "[1]": (False, None),
        '{"Q": 1} {}': (False, None),
        "{}": (True, ("Q", "A", "date", "user_id")),
        '{"A": null, "Q": "q", "A": "a", "x": 1}': (True, ("date", "user_id")),
        '{"user_id": "", "date": null, "A": "a", "Q": "q"}': (True, ()),
    }
    parsed = parse_feed(spark.createDataFrame([(raw,) for raw in given for _ in range(2)], "raw string"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("jsonObjectKeys") == 1
    assert Counter(rows_of(parsed.select("raw", "json_ok", "missing"))) == {(raw, *want): 2 for raw, want in given.items()}
