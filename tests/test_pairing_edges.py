"""Time pairing across hour boundaries, with one user owning most messages."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from convoflow.operators.pairs import pair_by_time
from convoflow.schemas import CONV_LOG


def brute_pairs(rows, query=None):
    """Walk each user's messages in (date, id) order, keeping one pending question."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[4], []).append(r)
    for user, msgs in by_user.items():
        pending = None
        for conv_id, date, qa, content, _ in sorted(msgs, key=lambda m: (m[1], m[0])):
            if qa == "Q" and (query is None or content == query):
                pending = (conv_id, date, content)
            elif qa == "A":
                if pending and (date - pending[1]).total_seconds() < 300:
                    out.append((user, pending[0], conv_id, pending[2], content, pending[1], date))
                pending = None
    return Counter(out)


def test_pairs_cross_hour_slices(spark):
    # made-up messages for the test: one hot user, answers just after hour boundaries, odd roles
    rng = random.Random(7)
    start = dt.datetime(2025, 8, 1, 23, 50)
    rows = []
    for i in range(600):
        user = "hot" if rng.random() < 0.7 else f"u{rng.randint(1, 5)}"
        t = start + dt.timedelta(seconds=rng.randint(0, 3 * 3600))
        qa = rng.choice(["Q", "A", "A", "q", None])
        content = rng.choice(["주가", "배당", "뉴스"])
        rows.append((f"20250801_{i:05d}", t, qa, content, user))
    # boundary cases: question before the hour, answer after it, within and beyond five minutes
    rows += [
        ("20250802_90001", dt.datetime(2025, 8, 2, 0, 58, 0), "Q", "경계", "edge"),
        ("20250802_90002", dt.datetime(2025, 8, 2, 1, 2, 59), "A", "ok", "edge"),
        ("20250802_90003", dt.datetime(2025, 8, 2, 1, 57, 0), "Q", "경계", "edge"),
        ("20250802_90004", dt.datetime(2025, 8, 2, 2, 2, 0), "A", "too late", "edge"),
    ]
    df = spark.createDataFrame(
        [(c, d, q, t, u, None, None, None, "20250801") for c, d, q, t, u in rows], CONV_LOG
    )
    got = Counter(tuple(r) for r in pair_by_time(df).collect())
    assert got == brute_pairs(rows)
    assert any(r[1] == "20250802_90001" for r in got) and not any(r[1] == "20250802_90003" for r in got)
    got_q = Counter(tuple(r) for r in pair_by_time(df, query="주가").collect())
    assert got_q == brute_pairs(rows, query="주가")
