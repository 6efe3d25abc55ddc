"""Repairs of the stored log as DataFrame -> DataFrame transforms.

Nothing here writes: each function returns the repaired rows (or the planned
changes), and ``plans.store`` writes them back to the affected day partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.functions.patterns import RE_ID
from convoflow.operators.sequence import first_per_key

POLICIES = ("long", "legacy", "strict")


def drop_malformed_ids(conv_log: DataFrame, policy: str = "long") -> DataFrame:
    """Rows kept by a malformed-id policy (long, legacy or strict)."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    return conv_log.where(~C.malformed("conv_id", policy))


def purge_cutoff(day: str) -> str:
    """The smallest id of a day; ids at or above it are purged (string order)."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError("cutoff day must be YYYYMMDD")
    return f"{day}_00000"


def purge_from(conv_log: DataFrame, day: str) -> DataFrame:
    """Rows whose id sorts below ``day_00000`` (binary string order)."""
    return conv_log.where(F.col("conv_id") < F.lit(purge_cutoff(day)))


def purged_ids(conv_log: DataFrame, day: str) -> DataFrame:
    """Ids removed by a purge from ``day``."""
    return conv_log.select("conv_id").where(F.col("conv_id") >= F.lit(purge_cutoff(day)))


def purge_labels(labels: DataFrame, conv_log: DataFrame, day: str) -> DataFrame:
    """Label rows left after a purge: those whose id was not deleted."""
    return labels.join(purged_ids(conv_log, day), "conv_id", "left_anti")


def candidate_hash(conv_log: DataFrame, salted: bool = False) -> F.Column:
    """Fingerprint recomputed from stored values, the date written as local ISO text."""
    extra = ["conv_id"] if salted else []
    return C.content_hash("user_id", "content", C.local_text("date"), *extra)


def backfill_candidates(conv_log: DataFrame) -> DataFrame:
    """Null-fingerprint rows with their candidate, and whether they may take it.

    A row takes its candidate when no stored row holds that value and no
    earlier row (by conv_id) with the same candidate exists. The stored check
    is a semi join against the candidates' distinct values, and the first-row
    check a partial min-aggregate per candidate, so a candidate shared by a
    third of the rows still spreads over many tasks.
    """
    nulls = conv_log.where(F.col("hash_value").isNull()).select(
        "conv_id", candidate_hash(conv_log).alias("candidate"), candidate_hash(conv_log, salted=True).alias("_salted")
    )
    stored = conv_log.select(F.col("hash_value").alias("candidate")).where(F.col("candidate").isNotNull())
    taken = stored.join(nulls.select("candidate").distinct(), "candidate", "left_semi").distinct()
    firsts = first_per_key(nulls, "candidate", ["conv_id"]).select("conv_id", F.lit(True).alias("_first"))
    return (
        nulls.join(taken.withColumn("_taken", F.lit(True)), "candidate", "left")
        .join(firsts, "conv_id", "left")
        .withColumn("free", F.col("_taken").isNull() & F.col("_first").isNotNull())
        .drop("_taken", "_first")
    )


def backfill_hash_skip(conv_log: DataFrame) -> DataFrame:
    """conv_id, candidate, new_hash: the candidate where free, else null."""
    c = backfill_candidates(conv_log)
    return c.select("conv_id", "candidate", F.when(F.col("free"), F.col("candidate")).alias("new_hash"))


def backfill_hash_salt(conv_log: DataFrame) -> DataFrame:
    """conv_id, candidate, new_hash: the candidate where free, else one salted with the id."""
    c = backfill_candidates(conv_log)
    return c.select(
        "conv_id", "candidate", F.when(F.col("free"), F.col("candidate")).otherwise(F.col("_salted")).alias("new_hash")
    )


def backfill_hash_all(conv_log: DataFrame) -> DataFrame:
    """conv_id, new_hash: every null fingerprint gets its candidate, repeats allowed."""
    return conv_log.where(F.col("hash_value").isNull()).select("conv_id", candidate_hash(conv_log).alias("new_hash"))


def apply_backfill(conv_log: DataFrame, fills: DataFrame) -> DataFrame:
    """The log with ``hash_value = coalesce(hash_value, new_hash)``; nothing else changes."""
    cols = conv_log.columns
    joined = conv_log.join(fills.select("conv_id", "new_hash"), "conv_id", "left")
    return joined.select(
        *[F.coalesce(F.col("hash_value"), F.col("new_hash")).alias(c) if c == "hash_value" else F.col(c) for c in cols]
    )


def cleanup(conv_log: DataFrame, policy: str = "long") -> DataFrame:
    """Delete malformed ids first, then fill free fingerprints over the survivors."""
    survivors = drop_malformed_ids(conv_log, policy)
    return apply_backfill(survivors, backfill_hash_skip(survivors))


def cleanup_changes(conv_log: DataFrame, policy: str = "long") -> DataFrame:
    """What ``cleanup`` does to each row it touches: delete, fill (with ``new_hash``) or skip a taken fingerprint."""
    deleted = conv_log.where(C.malformed("conv_id", policy)).select(
        "conv_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("new_hash")
    )
    fills = backfill_hash_skip(drop_malformed_ids(conv_log, policy))
    action = F.when(F.col("new_hash").isNull(), F.lit("skip")).otherwise(F.lit("fill"))
    return deleted.unionByName(fills.select("conv_id", action.alias("action"), "new_hash"))


def cleanup_report(repaired: DataFrame) -> DataFrame:
    """Statistics after a repair: totals, hashed, unhashed, distinct hashes, valid and invalid ids."""
    normal = F.coalesce(F.col("conv_id").rlike(RE_ID), F.lit(False))
    agg = repaired.select("conv_id", "hash_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count("hash_value").cast("bigint").alias("hashed"),
        F.count_distinct("hash_value").cast("bigint").alias("distinct_hashes"),
        F.count_if(normal).cast("bigint").alias("valid_ids"),
    )
    return agg.select(
        "total_rows",
        "hashed",
        (F.col("total_rows") - F.col("hashed")).alias("unhashed"),
        "distinct_hashes",
        "valid_ids",
        (F.col("total_rows") - F.col("valid_ids")).alias("invalid_ids"),
    )
