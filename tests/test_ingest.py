"""Feed ingest against a plain-Python statement of the same rules.

The brute force below walks the landed records one by one in (fetch_id, pos)
order, exactly as the rules read: validate, split into Q then A, fingerprint
over the raw date text, number per KST day above the stored maximum, keep the
first occurrence of each fingerprint that is not stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convoflow.plans import feed
from tests.conftest import rows_of

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
ID_RE = re.compile(r"^(\d{8})_(\d{5,})$")
KST = dt.timezone(dt.timedelta(hours=9))


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _instant(s):
    if not isinstance(s, str) or not DATE_RE.match(s):
        return None
    frac = re.search(r"\.(\d+)", s)
    norm = s
    if frac:
        norm = s.replace("." + frac.group(1), "." + frac.group(1).ljust(6, "0"))
    norm = norm.replace("Z", "+00:00")
    try:
        t = dt.datetime.fromisoformat(norm)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def brute_force_ingest(folder: str):
    feed_rows = pq.read_table(f"{folder}/feed_records.parquet").to_pylist()
    log = pq.read_table(f"{folder}/conv_log.parquet").to_pylist()
    stored_hashes = {r["hash_value"] for r in log if r["hash_value"] is not None}
    high = Counter()
    for r in log:
        m = ID_RE.match(r["conv_id"] or "")
        if m:
            high[m.group(1)] = max(high[m.group(1)], int(m.group(2)))
    records = {}
    for r in feed_rows:
        records.setdefault((r["fetch_id"], r["pos"]), r)
    seq = Counter()
    seen = set()
    numbered, new, rejected = [], [], 0
    for key in sorted(records):
        raw = records[key]["raw"]
        try:
            obj = json.loads(raw)
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or any(k not in obj for k in ("Q", "A", "date", "user_id")):
            rejected += 1
            continue
        date_text = obj["date"] if isinstance(obj["date"], str) else None
        instant = _instant(date_text)
        if instant is None:
            rejected += 1
            continue
        user = _text(obj["user_id"])
        user = "UNKNOWN" if user is None or user == "" else user
        day = instant.astimezone(KST).strftime("%Y%m%d")
        q, a = _text(obj["Q"]), _text(obj["A"])
        hq = hashlib.md5(f"{user}_{'None' if q is None else q}_{date_text}".encode()).hexdigest()
        ha = hashlib.md5(f"{user}_{'None' if a is None else a}_{date_text}".encode()).hexdigest()
        for qa, content, h, ref in (("Q", q, hq, None), ("A", a, ha, hq)):
            seq[day] += 1
            conv_id = f"{day}_{high[day] + seq[day]:05d}"
            row = (conv_id, instant.replace(tzinfo=None), qa, content, user, _text(obj.get("tenant_id")), h, ref, day)
            numbered.append(row)
            if h not in seen and h not in stored_hashes:
                new.append(row)
            seen.add(h)
    return numbered, new, rejected


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_ingest_summary_matches_brute_force(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    numbered, new, rejected = brute_force_ingest(folder)
    got = rows_of(feed.ingest_summary(spark, folder))
    total, n = len(numbered), len(new)
    pct = float(int(1000 * (total - n) / total + 0.5) / 10) if total else 0.0
    assert got == [(total, n, total - n, pct, rejected)]


def test_assign_ids_matches_brute_force(spark, small):
    numbered, _, _ = brute_force_ingest(small)
    got = {(r[0]) for r in rows_of(feed.assign_ids(spark, small).select("conv_id"))}
    assert got == {r[0] for r in numbered}
