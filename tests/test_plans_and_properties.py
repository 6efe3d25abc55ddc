"""Plan shapes (pushdown, broadcasts, no Python in column expressions) and properties."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.plans import audit, feed, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_day_pushes_prefix_filter(spark, small):
    plan = _plan(audit.scan_day(spark, small, "20250815"))
    assert "PushedFilters" in plan and "StringStartsWith(conv_id,20250815_)" in plan


def test_projection_is_pruned(spark, small):
    plan = _plan(audit.duplicate_hashes(spark, small))
    assert "ReadSchema: struct<hash_value:string>" in plan


def test_ticker_lookup_broadcasts_dictionary(spark, small):
    plan = _plan(text.ticker_lookup(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_text_columns_stay_in_the_jvm(spark, small):
    for job in (text.click_flag, text.strip_suffix, text.count_tokens, text.term_spans, text.contains_term,
                text.drop_theme_words, audit.content_hash, feed.explode_qa):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_results_do_not_depend_on_partition_count(spark, small):
    before = sorted(feed.assign_ids(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(feed.assign_ids(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab _가나\n😀(KR:1)")), max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=8))
def test_content_hash_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "u string, c string, d string")
    got = [r[0] for r in df.select(C.content_hash("u", "c", "d")).collect()]
    want = [hashlib.md5("_".join("None" if x is None else x for x in r).encode()).hexdigest() for r in rows]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=8))
def test_conv_id_round_trip(spark, seqs):
    df = spark.createDataFrame([("20250801", s) for s in seqs], "day string, seq long")
    ids = df.select(C.make_conv_id("day", "seq").alias("id"))
    back = ids.select("id", C.id_day("id").alias("d"), C.id_seq("id").alias("s")).collect()
    for r, s in zip(back, seqs):
        assert r.id == f"20250801_{s:05d}" and r.d == "20250801" and r.s == s


def test_local_text_formats(spark):
    import datetime as dt

    rows = [(dt.datetime(2025, 8, 1, 15, 0, 0),), (dt.datetime(2025, 8, 1, 15, 0, 0, 120000),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(C.local_text("t")).collect()]
    assert got == ["2025-08-02T00:00:00+09:00", "2025-08-02T00:00:00.120000+09:00"]
    days = [r[0] for r in df.select(C.day_key(F.col("t"))).collect()]
    assert days == ["20250802", "20250802"]


def test_history_scans_are_column_pruned(spark, small):
    from convoflow.operators import ingest as I
    from convoflow.sources.tables import Tables

    t = Tables(spark, small)
    msgs, _ = I.feed_messages(t.feed_records)
    plan = _plan(I.dedup_by_hash(msgs, t.conv_log)) + _plan(I.day_high_water(msgs, t.conv_log))
    log_scans = [line for line in plan.splitlines() if "conv_log.parquet" in line]
    assert log_scans
    for line in log_scans:
        schema = line[line.index("ReadSchema: "):]
        by_hash = schema.startswith("ReadSchema: struct<hash_value:string>")
        assert by_hash or schema.startswith("ReadSchema: struct<conv_id:string>"), schema
        # a fingerprint may be stored under any date, so no date filter may narrow this scan
        assert not by_hash or "date#" not in line, line


def test_parsed_messages_carry_no_raw_text(spark):
    """The raw text is kept of rejected records only, so valid ones aren't written and read twice."""
    from convoflow.operators import ingest as I
    from convoflow.schemas import FEED_RECORDS

    # made up for the test
    valid = '{"Q": "q", "A": "a", "date": "2025-09-01T00:00:00Z", "user_id": "u", "tenant_id": null}'
    row = {f.name: None for f in FEED_RECORDS.fields} | {"fetch_id": 1, "tenant": "retail"}
    feed = spark.createDataFrame([row | {"pos": 0, "raw": valid}, row | {"pos": 1, "raw": "{broken"}], FEED_RECORDS)
    kept = []
    messages, rejects = I.feed_messages(feed, lambda rows: kept.append(rows) or rows)
    assert {(r["pos"], r["raw"]) for r in kept[0].select("pos", "raw").collect()} == {(0, None), (1, "{broken")}
    assert messages.count() == 2
    assert [(r["raw"], r["reason"]) for r in rejects.collect()] == [("{broken", "bad_json")]
