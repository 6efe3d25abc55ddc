"""Each job with a reference SQL statement gives the same rows as DuckDB.

The SQL constants live beside the jobs (``NAME_SQL`` states what job
``name`` computes); here both run over the same Parquet tables, on the small
scale and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from convoflow.plans import audit, maintenance, models, text
from tests.conftest import rows_of

TABLES = ["conv_log", "stock_labels", "click_flags", "tickers", "model_scores", "text_vectors",
          "judged_questions", "file_log_rows", "feed_records"]


def _pairs():
    out = []
    for module in (audit, text, models, maintenance):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                out.append((name, getattr(module, name), getattr(module, attr)))
    return out


PAIRS = _pairs()


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rows = con.execute(sql).fetchall()
    con.close()

    def plain(v):
        if isinstance(v, list):
            return tuple(plain(x) for x in v)
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    return [tuple(plain(x) for x in r) for r in rows]


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(request, spark, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    got = rows_of(job(spark, folder))
    want = _duck(folder, sql)
    assert Counter(got) == Counter(want)


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 25
