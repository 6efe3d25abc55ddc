"""Answers of the feed split into records, against Python's own JSON reader."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from convoflow.plans import feed
from convoflow.schemas import FEED_RESPONSES
from convoflow.sources.responses import split_answers, typed_records

KEYS = ["Q", "A", "date", "user_id"]


def expected(responses):
    """Rows and failed ids, by parsing each body as a whole."""
    rows, failed = [], {}
    for r in responses:
        try:
            body = json.loads(r["body"]) if r["status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        if not isinstance(body, list):
            failed[r["response_id"]] = r["status"]
            continue
        text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        for pos, e in enumerate(body):
            record = isinstance(e, dict)
            values = [text(e.get(k)) if record else None for k in [*KEYS, "tenant_id"]]
            rows.append((r["response_id"], pos, r["tenant"], record, [k for k in KEYS if k not in e] if record else None, *values))
    return sorted(rows, key=lambda r: r[:2]), failed


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_whole_table(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows, failed = expected(pq.read_table(f"{folder}/feed_responses.parquet").to_pylist())
    assert sorted((tuple(r) for r in feed.read_log_feed(spark, folder).collect()), key=lambda r: r[:2]) == rows
    assert {r["response_id"]: r["status"] for r in feed.failed_requests(spark, folder).collect()} == failed


def test_odd_bodies(spark):
    """Bodies made up for the test."""
    record = '{"Q": " a\\u0041\\n", "A": null, "date": "d", "user_id": 7, "q": 1, "session": {"x": [1, {"y": "z"}]}}'
    bodies = {
        "array": f"\n[{record},\n {record[:-1]}, \"tenant_id\": {{\"a\": [1, \"b\"]}}}}] ",
        "others": '[1, "text", "{}", null, [], {}, true]',
        "repeated key": '[{"Q": "first", "Q": "last"}]',
        "empty array": "[]",
        "not_json": f"[{record}, {record[:30]}",
        "trailing text": f"[{record}] x",
        "two arrays": "[1][2]",
        "closed twice": '[1],1]',
        "two values": "[1],[2]",
        "not_array": '{"error": "busy"}',
        "text": '"[]"',
        "empty_body": " \n",
        "nothing": None,
    }
    at = dt.datetime(2025, 8, 1)
    rows = [(k, "retail", at, at, at, 200, body) for k, body in enumerate(bodies.values())]
    rows += [(100, "pro", at, at, at, 503, "[]"), (101, "pro", at, at, at, None, None)]
    responses = spark.createDataFrame(rows, FEED_RESPONSES)
    elements, failed = split_answers(responses)
    good, bad = expected([r.asDict() for r in responses.collect()])
    assert sorted((tuple(r) for r in typed_records(elements).collect()), key=lambda r: r[:2]) == good
    reasons = {r["response_id"]: r["reason"] for r in failed.collect()}
    assert set(reasons) == set(bad)
    names = dict(enumerate(bodies)) | {100: "http_status", 101: "no_answer"}
    assert all(reasons[k] == names[k] for k in reasons if names[k] in reasons.values())
