"""Landed feed records: one row per element of a fetched JSON array.

A fetch may land twice, so copies of (fetch_id, pos) are collapsed first. The
JSON text is parsed once per record into its key list and the five fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.schemas import FEED_FIELDS, REQUIRED_KEYS

# Tenants served by the feed, in the order their responses are processed.
DEFAULT_TENANTS = ["retail", "pro"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (fetch_id, pos); rows equal in that key are copies."""
    return feed.dropDuplicates(["fetch_id", "pos"])


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse raw JSON into typed text fields, keeping missing keys apart from nulls.

    Adds ``json_ok`` (raw is one JSON object), ``missing`` (required keys that
    are absent, in order; null when not ``json_ok``) and the values of Q, A,
    date, user_id and tenant_id as text (null when absent or null).
    """
    # a column of its own, so the text is not parsed again wherever the keys are used
    keyed = feed.withColumn("_keys", F.when(C.one_json_value("raw"), F.json_object_keys("raw")))
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    parsed = keyed.select(
        "*",
        F.col("_keys").isNotNull().alias("json_ok"),
        F.array_except(required, "_keys").alias("missing"),
        F.json_tuple("raw", *FEED_FIELDS).alias(*[f"_{f}" for f in FEED_FIELDS]),
    ).drop("_keys")
    for f in FEED_FIELDS:
        parsed = parsed.withColumn(f, F.when(F.col("json_ok"), F.col(f"_{f}"))).drop(f"_{f}")
    return parsed


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``status`` (ok, bad_json, missing_keys, bad_date) and the parsed ``instant``."""
    instant = C.parse_feed_time("date")
    status = (
        F.when(~F.col("json_ok"), F.lit("bad_json"))
        .when(F.size("missing") > 0, F.lit("missing_keys"))
        .when(instant.isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("instant", instant).withColumn("status", status)


def checked(feed: DataFrame) -> DataFrame:
    """Distinct records, parsed and validated (one JSON parse per record)."""
    return validate(parse_feed(distinct_records(feed)))


def split_checked(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records, and rejects with raw text and reason, of checked records."""
    ok = rows.where(F.col("status") == "ok")
    rejects = rows.where(F.col("status") != "ok").select(
        "fetch_id", "pos", "tenant", "raw", F.col("status").alias("reason")
    )
    return ok, rejects


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid parsed records, and rejects with raw text and reason."""
    return split_checked(checked(feed))
