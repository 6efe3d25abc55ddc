"""Stores that extend given tables, reads limited to near ids, and small jobs against plain Python."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from convoflow.functions import core as C
from convoflow.operators import ingest as I
from convoflow.plans import feed, maintenance, vectors
from convoflow.plans.store import extended_store
from convoflow.sources.feed import split_checked
from convoflow.sources.tables import Tables


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_added_rows_are_kept_apart_from_given_tables(spark, small):
    store = extended_store(spark, small, ["conv_log", "stock_labels"])
    given = len(_read(small, "conv_log"))
    assert store.read("conv_log").count() == given
    store.append("conv_log", Tables(spark, small).conv_log.limit(3))
    assert store.read("conv_log").count() == given + 3
    assert spark.read.parquet(store.path("conv_log")).count() == 3
    store.replace("stock_labels", store.read("stock_labels").limit(2))
    assert store.read("stock_labels").count() == 2


def test_a_fingerprint_counts_under_any_date(spark, small):
    stored = Tables(spark, small).conv_log.where("hash_value IS NOT NULL").limit(5)
    moved = stored.selectExpr("* EXCEPT (date, day)", "date + INTERVAL 40 DAYS AS date", "'20251231' AS day")
    new = spark.createDataFrame([("not stored", "20251231")], "hash_value string, day string")
    messages = stored.select("hash_value", "day").unionByName(new)
    assert [r["hash_value"] for r in I.not_stored(messages, moved).collect()] == ["not stored"]


def test_few_fingerprints_outside_the_batch_are_looked_at(spark, monkeypatch):
    """Also when the batch has more messages than the bit table has rows."""
    monkeypatch.setattr(I, "BROADCAST_ROWS", 50)
    stored = spark.range(20_000).selectExpr("md5(string(id)) AS hash_value")
    batch = spark.range(19_900, 20_010).selectExpr("md5(string(id)) AS hash_value").unionByName(spark.sql("SELECT string(null) AS hash_value"))
    near = I._maybe_in(stored, batch)
    assert near.join(batch, "hash_value", "left_semi").count() == 100
    assert near.count() < 2_000
    new = I.not_stored(batch, stored)
    assert "_bits" in new._jdf.queryExecution().toString()
    assert {r["hash_value"] for r in new.collect()} == {None} | {hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000, 20_010)}


def test_new_messages_are_picked_without_shuffling_texts(spark, small):
    """Which messages are new is broadcast, however the planner judges its size."""
    t = Tables(spark, small)
    valid, _ = split_checked(I.placed_records(t.feed_records))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = I.new_messages(valid, t.conv_log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin [fetch_id" in plan and "SortMergeJoin [fetch_id" not in plan


def test_only_labels_with_near_ids_are_read(spark, odd):
    t = Tables(spark, odd)
    ids = [r["conv_id"] for r in _read(odd, "stock_labels")]
    day = sorted(i for i in ids if i)[0][:8]
    rows = t.conv_log.where("conv_id IS NULL").select("conv_id").unionByName(spark.createDataFrame([(f"{day}_00001",)], "conv_id string"))
    near = I.with_near_ids(t.stock_labels, rows)
    assert sorted(r["conv_id"] for r in near.collect()) == sorted(i for i in ids if i and i.startswith(day))
    assert f"StringStartsWith(conv_id,{day})" in near._jdf.queryExecution().toString()
    assert I.with_near_ids(t.stock_labels, rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_cleanup_samples(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    log = _read(folder, "conv_log")
    ids = [r["conv_id"] for r in log if r["hash_value"] is None]
    got = maintenance.cleanup_samples(spark, folder).collect()
    nulls = [r["conv_id"] for r in got if r["reason"] == "null_hash"]
    assert sorted(nulls, key=lambda i: (i is not None, i)) == sorted(ids, key=lambda i: (i is not None, i))[:3]
    bad = [r["conv_id"] for r in got if r["reason"] == "malformed_id"]
    assert len(bad) == min(5, maintenance.A.cleanup_preview(Tables(spark, folder).conv_log).first()["long_bad"])


def test_model_is_asked_before_the_result_is_read(spark, small):
    replies = vectors.llm_annotate(spark, small)
    assert "MapIn" not in replies._jdf.queryExecution().toString()
    assert replies.count() == sum(r["qa"] == "Q" and r["content"] is not None for r in _read(small, "conv_log"))


def test_feed_question_labels(spark, small):
    """Every distinct question once; about a stock when any dictionary entry is part of it."""
    tickers = {r["ticker"] for r in _read(small, "tickers") if None not in r.values()} - {""}
    kept = feed.feed_question_labels(spark, small).collect()
    questions = feed.explode_qa(spark, small).where("qa = 'Q'").select("content").distinct()
    assert {r["content"] for r in kept} == {r["content"] for r in questions.collect()}
    number = lambda r: (r["conv_id"][:8], int(r["conv_id"][9:]))
    from_zero = map(number, feed.assign_ids_zero_based(spark, small).where("qa = 'Q'").collect())
    assert {number(r) for r in kept} <= {(day, n + 1) for day, n in from_zero}
    assert len({r["hash_value"] for r in kept}) == len(kept) > 0
    for r in kept:
        assert r["ensemble"] == ("o" if any(t in (r["content"] or "") for t in tickers) else "x")


def test_zero_based_ids_lie_one_below(spark, small):
    numbers = lambda df: sorted(int(r["conv_id"].split("_")[1]) for r in df.collect() if r["conv_id"].startswith(first))
    zero = feed.assign_ids_zero_based(spark, small)
    first = min(r["conv_id"] for r in zero.select("conv_id").collect())[:9]
    found = numbers(zero)
    assert found == list(range(len(found)))


def test_embeddings_have_one_length_and_equal_texts_agree(spark, small):
    seen = {}
    for r in vectors.embed_text(spark, small).collect():
        assert len(r["vec"]) == 64 and seen.setdefault(r["text"], r["vec"]) == r["vec"]
    texts = {r["content"] for r in _read(small, "conv_log") if r["qa"] == "Q" and r["content"] is not None}
    assert texts <= set(seen)


def test_users_and_tenants_are_normalized(spark):
    rows = spark.createDataFrame([(None, None), ("", ""), (" ", "pro"), ("u1", "PRO"), ("u2", "other")], "user string, tenant string")
    got = rows.select(C.normalize_user("user"), C.normalize_tenant("tenant", ["retail", "pro"]), C.normalize_tenant("tenant", None)).collect()
    assert [r[0] for r in got] == ["UNKNOWN", "UNKNOWN", " ", "u1", "u2"]
    assert [r[1] for r in got] == ["retail", "retail", "pro", "retail", "retail"]
    assert [r[2] for r in got] == [None, "", "pro", "PRO", "other"]


def test_exported_datasets_hold_the_rows_they_count(spark, small):
    index = {r["dataset"]: r for r in maintenance.export_report(spark, small).collect()}
    assert set(index) == {"rows", "counts", "pairs", "unlinked"}
    assert index["rows"]["rows"] == len(_read(small, "conv_log"))
    assert all(spark.read.parquet(r["path"]).count() == r["rows"] for r in index.values())
