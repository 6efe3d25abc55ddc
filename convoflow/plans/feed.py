"""Feed jobs: parse, validate, order, fingerprint and number landed feed records.

Each job takes (spark, tables folder) and reads ``feed_records`` (and
``conv_log`` where the stored state matters). None of them writes; the
storing jobs are in ``plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators import ingest as I
from convoflow.operators import labels as L
from convoflow.functions import dictionary as D
from convoflow.plans.store import materialise
from convoflow.sources import feed as S
from convoflow.sources.responses import split_answers, typed_records
from convoflow.sources.tables import Tables

DEFAULT_ALLOWED_TENANTS = ["retail", "pro"]
DEFAULT_FALLBACK_TENANT = "retail"
MICROS_PER_HOUR = 3_600_000_000


def _keep(spark: SparkSession):
    """Write parsed records to the work folder once, for plans that read them several times."""
    return lambda df: materialise(spark, df, "feed-checked")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return S.parse_feed(S.distinct_records(Tables(spark, base).feed_records))


def parse_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landed feed records parsed with missing keys kept apart from null values."""
    return _records(spark, base).select(
        "fetch_id", "pos", "tenant", "json_ok", "missing", "Q", "A", "date", "user_id", "tenant_id"
    )


def validate_records(spark: SparkSession, base: str) -> DataFrame:
    """Status of every landed record: ok, bad_json, missing_keys or bad_date."""
    return S.validate(_records(spark, base)).select("fetch_id", "pos", "status")


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """The rejects output of validation: raw text and reason."""
    _, rejects = S.split_valid(Tables(spark, base).feed_records)
    return rejects


def union_feeds(spark: SparkSession, base: str, tenants: list[str] | None = None) -> DataFrame:
    """Records of the requested tenants with an explicit arrival order."""
    return I.union_feeds(Tables(spark, base).feed_records, tenants).select("fetch_id", "pos", "tenant", "src_ord")


def normalize_user(spark: SparkSession, base: str) -> DataFrame:
    """Missing or empty user ids replaced with UNKNOWN."""
    recs = _records(spark, base).where(F.array_contains(F.json_object_keys("raw"), "user_id"))
    return recs.select("fetch_id", "pos", F.col("user_id").alias("user_in"), C.normalize_user("user_id").alias("user"))


def normalize_tenant(
    spark: SparkSession,
    base: str,
    allowed: list[str] | None = DEFAULT_ALLOWED_TENANTS,
    fallback: str = DEFAULT_FALLBACK_TENANT,
) -> DataFrame:
    """Each record's tenant mapped to an allowed tenant or a default."""
    recs = _records(spark, base).where(F.col("json_ok"))
    return recs.select(
        "fetch_id",
        "pos",
        F.col("tenant_id").alias("tenant_in"),
        C.normalize_tenant("tenant_id", allowed, fallback).alias("tenant_out"),
    )


def _messages(spark: SparkSession, base: str, keep=None) -> DataFrame:
    msgs, _ = I.feed_messages(Tables(spark, base).feed_records, keep)
    return msgs


def explode_qa(spark: SparkSession, base: str) -> DataFrame:
    """Question and answer messages of every valid record, fingerprinted."""
    return _messages(spark, base).select(
        "fetch_id", "pos", "qa", "content", "user", "tenant_id", "date_text", "hash_value", "hash_ref"
    )


def to_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time of every valid record as KST text and business day."""
    valid, _ = S.split_valid(Tables(spark, base).feed_records)
    return valid.select(
        "fetch_id",
        "pos",
        F.col("date").alias("date_text"),
        "instant",
        C.local_text("instant").alias("local_text"),
        C.day_key("instant").alias("day"),
    )


def day_high_water(spark: SparkSession, base: str) -> DataFrame:
    """Highest stored sequence of each day a feed batch touches."""
    t = Tables(spark, base)
    msgs, _ = I.feed_messages(t.feed_records, _keep(spark))
    return I.day_high_water(msgs, t.conv_log)


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every message numbered per day in arrival order above the stored maximum."""
    t = Tables(spark, base)
    msgs, _ = I.feed_messages(t.feed_records, _keep(spark))
    numbered = I.assign_ids(msgs, I.day_high_water(msgs, t.conv_log))
    return numbered.select("fetch_id", "pos", "qa", "day", "conv_id")


def assign_ids_zero_based(spark: SparkSession, base: str) -> DataFrame:
    """Every message numbered per day from zero, ignoring stored rows."""
    numbered = I.assign_ids(_messages(spark, base, _keep(spark)), None, zero_based=True)
    return numbered.select("fetch_id", "pos", "qa", "conv_id")


def dedup_by_hash(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose fingerprint is neither stored nor seen earlier in the batch."""
    t = Tables(spark, base)
    msgs, _ = I.feed_messages(t.feed_records, _keep(spark))
    return I.dedup_by_hash(msgs, t.conv_log).select("fetch_id", "pos", "qa", "hash_value")


def feed_question_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct questions of the feed, whether each is about a stock and came from a click.

    Messages are numbered per day from 00001 as if nothing were stored; the
    first occurrence of each fingerprint is kept. A question is about a stock
    when it contains a dictionary entry (an Aho-Corasick scan per Arrow batch).
    """
    t = Tables(spark, base)
    msgs, _ = I.feed_messages(t.feed_records, _keep(spark))
    kept = I.first_occurrences(I.assign_ids(msgs, None)).where(F.col("qa") == "Q")
    kept = D.contains_any(kept, "content", L.clean_tickers(t.tickers), "about_stock", _keep(spark))
    return kept.select(
        "conv_id",
        F.col("user").alias("user_id"),
        "tenant_id",
        "content",
        "hash_value",
        F.when(F.col("about_stock"), F.lit("o")).otherwise(F.lit("x")).alias("ensemble"),
        C.click_flag("content").alias("clicked"),
    )


def feed_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed records per reason and fetch day, beside all records fetched on that day."""
    rows = S.checked(Tables(spark, base).feed_records)
    counts = rows.groupBy(C.day_key("fetched_at").alias("fetch_day"), F.col("status").alias("reason")).agg(
        F.count(F.lit(1)).alias("rejected")
    )
    fetched = F.sum("rejected").over(Window.partitionBy("fetch_day"))
    return counts.select("fetch_day", "reason", "rejected", fetched.alias("records")).where(F.col("reason") != "ok")


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Days with records that first arrived in a fetch of a later window, with their number and delay.

    Records whose question has one fingerprint are one record, fetched several times.
    """
    valid, _ = S.split_valid(Tables(spark, base).feed_records)
    question = C.content_hash(C.normalize_user("user_id"), "Q", "date")
    arrival = F.min(F.struct("fetch_id", "pos", "from_utc", "fetched_at", "instant"))
    first = valid.groupBy(question.alias("question")).agg(arrival.alias("first")).select("first.*")
    late = F.col("instant") < F.col("from_utc")
    micros = F.when(late, F.unix_micros("fetched_at") - F.unix_micros("instant"))
    days = first.groupBy(C.day_key("instant").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        (F.sum(micros) / F.count(micros) / MICROS_PER_HOUR).alias("avg_delay_hours"),
        (F.max(micros) / MICROS_PER_HOUR).alias("max_delay_hours"),
    )
    return days.where(F.col("late") > 0)


def feed_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days of a tenant to be fetched again: never requested, always failed, or asked before the day was over.

    Looks at every whole UTC day between the first and the last requested window.
    """
    answers = Tables(spark, base).feed_responses
    is_array = F.coalesce(F.col("body").rlike(r"^\s*\[") & C.one_json_value("body"), F.lit(False))
    answers = answers.select("tenant", "from_utc", "to_utc", "requested_at", (F.coalesce(F.col("status") == 200, F.lit(False)) & is_array).alias("good"))
    covered = answers.select("*", F.explode(_whole_days("from_utc", "to_utc")).alias("day")).groupBy("tenant", "day").agg(
        F.max("good").alias("good"),
        F.max(F.col("good") & (F.col("requested_at") >= F.date_add("day", 1).cast("timestamp"))).alias("complete"),
    )
    span = answers.agg(F.min("from_utc").alias("first"), F.max("to_utc").alias("last"))
    days = span.select(F.explode(_whole_days("first", "last")).alias("day"))
    wanted = answers.select("tenant").distinct().join(F.broadcast(days))  # a few tenants by calendar days
    reason = F.when(F.col("good").isNull(), F.lit("never")).when(F.col("good"), F.lit("early")).otherwise(F.lit("failed"))
    found = wanted.join(covered, ["tenant", "day"], "left")
    return found.where(~F.coalesce(F.col("complete"), F.lit(False))).select("tenant", "day", reason.alias("reason"))


def _whole_days(start: str, end: str) -> Column:
    """The UTC dates that lie wholly between two instants."""
    first = F.when(F.col(start) == F.date_trunc("day", start), F.to_date(start)).otherwise(F.date_add(F.to_date(start), 1))
    last = F.date_sub(F.to_date(end), 1)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of one ingest run over the landed feed: seen, new, duplicate, rejected."""
    t = Tables(spark, base)
    numbered, new, rejects = I.number_and_dedup(t.feed_records, t.conv_log, keep=_keep(spark))
    return I.ingest_counts(numbered, new, rejects)


def read_log_feed(spark: SparkSession, base: str) -> DataFrame:
    """The records of all good answers of the feed, in arrival order, with their required fields as text."""
    elements, _ = split_answers(Tables(spark, base).feed_responses)
    return typed_records(elements)


def failed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests to the feed that brought no usable answer, with status and reason."""
    return split_answers(Tables(spark, base).feed_responses)[1]
