"""Audits of the stored log: link coverage, fingerprints, id classes, recent rows.

Counts are fused into single aggregates (partial aggregation before the
shuffle). Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators.sequence import ordered_sequence


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def qa_link_stats(conv_log: DataFrame) -> DataFrame:
    """Rows, questions, answers, and answers with and without a question reference."""
    qa, ref = F.col("qa"), F.col("hash_ref")
    return conv_log.select("qa", "hash_ref").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        _count_if(qa == "Q").alias("questions"),
        _count_if(qa == "A").alias("answers"),
        _count_if((qa == "A") & ref.isNotNull()).alias("answers_linked"),
        _count_if((qa == "A") & ref.isNull()).alias("answers_unlinked"),
    )


def coverage_by_role(conv_log: DataFrame) -> DataFrame:
    """Per exact role text (null included): rows, rows with a hash, rows with a reference."""
    return conv_log.groupBy("qa").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("hash_value").cast("bigint").alias("with_hash"),
        F.count("hash_ref").cast("bigint").alias("with_ref"),
    )


def duplicate_hashes(conv_log: DataFrame) -> DataFrame:
    """Non-null fingerprints stored in two or more rows, with their row counts."""
    return (
        conv_log.select("hash_value")
        .where(F.col("hash_value").isNotNull())
        .groupBy("hash_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .where(F.col("rows") > 1)
    )


def top_duplicate_hashes(conv_log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most repeated fingerprints, ties by fingerprint."""
    top = duplicate_hashes(conv_log).orderBy(F.desc("rows"), F.asc("hash_value")).limit(k)
    return _ranked(top, [F.desc("rows"), F.asc("hash_value")]).select("rank", "hash_value", "rows")


ID_CLASSES = ["normal", "with_hash", "other"]


def id_pattern_counts(conv_log: DataFrame, pattern: str = "long") -> DataFrame:
    """Rows per id class; all three classes are reported, 0 when empty."""
    cls = C.id_class("conv_id", pattern)
    counts = conv_log.select("conv_id").agg(
        *[_count_if(cls == c).alias(c) for c in ID_CLASSES]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in ID_CLASSES)
    return counts.selectExpr(f"stack({len(ID_CLASSES)}, {stacked}) as (id_class, rows)")


def classify_conv_id(conv_log: DataFrame) -> DataFrame:
    """Each id's class under the long and the legacy malformed-id definitions."""
    return conv_log.select(
        "conv_id",
        C.id_class("conv_id", "long").alias("class_long"),
        C.id_class("conv_id", "legacy").alias("class_legacy"),
    )


def unlinked_answers(conv_log: DataFrame) -> DataFrame:
    """Answers without a question reference (a dangling reference is not reported)."""
    return conv_log.where((F.col("qa") == "A") & F.col("hash_ref").isNull())


def _latest_first():
    return [F.desc_nulls_first("date"), F.asc("conv_id")]


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` is already cut to k rows; ranking it is a one-partition sort of k rows
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_messages(conv_log: DataFrame, k: int = 10, n: int = 50) -> DataFrame:
    """The ``k`` latest messages (null dates first, ties by id) with previews."""
    top = conv_log.select("conv_id", "date", "qa", "content", "hash_value").orderBy(*_latest_first()).limit(k)
    return _ranked(top, _latest_first()).select(
        "rank", "conv_id", "date", "qa",
        C.preview("content", n, ellipsis=False).alias("preview"),
        C.hash8("hash_value").alias("hash8"),
    )


def recent_unlinked(conv_log: DataFrame, k: int = 5, n: int = 30) -> DataFrame:
    """The ``k`` latest answers without a question reference."""
    top = unlinked_answers(conv_log).select("conv_id", "date", "content", "hash_value").orderBy(*_latest_first()).limit(k)
    return _ranked(top, _latest_first()).select(
        "rank", "conv_id", "date",
        C.preview("content", n, ellipsis=False).alias("preview"),
        C.hash8("hash_value").alias("hash8"),
    )


def ordered_extract(conv_log: DataFrame, day: str | None = None, limit: int = 0) -> DataFrame:
    """Rows of an optional KST date, newest first (null dates first, then id), ranked; ``limit`` 0 keeps all.

    With a limit, a per-partition top-k keeps the work small. Without one, the
    rank comes from a bucketed sequence (bucket = the hour, newest first), so
    no single task sorts the whole log.
    """
    rows = conv_log
    if day:
        rows = rows.where(C.day_key("date") == F.lit(day))
    if limit and limit > 0:
        top = rows.orderBy(*_latest_first()).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_latest_first())).cast("bigint"))
    else:
        hour = F.floor(F.unix_micros("date") / F.lit(3_600_000_000))
        bucket = F.coalesce(-hour, F.lit(-(1 << 62)))
        ranked = ordered_sequence(rows.withColumn("_hour", bucket), [], ["_hour"], _latest_first(), "rank").drop("_hour")
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), *conv_log.columns)


def busiest_days(conv_log: DataFrame, k: int = 10, year: str = "2025") -> DataFrame:
    """Id prefixes with the most rows among ids that start with ``year`` and contain '_'."""
    ids = conv_log.select("conv_id").where(F.col("conv_id").startswith(year) & F.col("conv_id").contains("_"))
    counts = ids.groupBy(F.substring_index("conv_id", "_", 1).alias("prefix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    order = [F.desc("rows"), F.asc("prefix")]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "prefix", "rows")


def id_samples(conv_log: DataFrame, pattern: str = "long", normal: int = 5, others: int = 10) -> DataFrame:
    """First ids of each class in ascending order: ``normal`` normal ids, ``others`` of each other class.

    The per-class limit is planned as a window group limit, so each partition keeps
    only its first few ids per class before the shuffle.
    """
    cls = conv_log.select("conv_id", C.id_class("conv_id", pattern).alias("id_class"))
    w = Window.partitionBy("id_class").orderBy("conv_id")
    ranked = cls.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.when(F.col("id_class") == "normal", F.lit(normal)).otherwise(F.lit(others))
    # a literal bound first, so the limit is applied per partition before the shuffle
    top = ranked.where(F.col("rank") <= F.lit(max(normal, others)))
    return top.where(F.col("rank") <= keep).select("id_class", "rank", "conv_id")


def hash_coverage(conv_log: DataFrame) -> DataFrame:
    """Rows with and without a fingerprint, exact distinct fingerprints, null references."""
    agg = conv_log.select("hash_value", "hash_ref").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count("hash_value").cast("bigint").alias("with_hash"),
        F.count_distinct("hash_value").cast("bigint").alias("distinct_hashes"),
        _count_if(F.col("hash_ref").isNull()).alias("null_refs"),
    )
    return agg.select(
        "total_rows",
        "with_hash",
        (F.col("total_rows") - F.col("with_hash")).alias("without_hash"),
        "distinct_hashes",
        "null_refs",
        (F.col("with_hash") - F.col("distinct_hashes")).alias("repeated_hashes"),
    )


def cleanup_preview(conv_log: DataFrame) -> DataFrame:
    """Dry-run counts: null fingerprints and the ids each deletion policy would remove."""
    return conv_log.select("conv_id", "hash_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        _count_if(F.col("hash_value").isNull()).alias("null_hash"),
        _count_if(~C.malformed("conv_id", "strict")).alias("normal_ids"),
        _count_if(C.malformed("conv_id", "long")).alias("long_bad"),
        _count_if(C.malformed("conv_id", "legacy")).alias("legacy_bad"),
        _count_if(C.malformed("conv_id", "strict")).alias("strict_bad"),
    )


def cleanup_samples(conv_log: DataFrame, policy: str = "long", null_rows: int = 3, bad_ids: int = 5) -> tuple[DataFrame, DataFrame]:
    """Samples for the dry run: first null-fingerprint rows and first rows with malformed ids."""
    nulls = conv_log.where(F.col("hash_value").isNull()).orderBy("conv_id").limit(null_rows)
    bad = conv_log.where(C.malformed("conv_id", policy)).orderBy("conv_id").limit(bad_ids)
    return nulls, bad


def daily_question_stats(conv_log: DataFrame, stock_labels: DataFrame, click_flags: DataFrame) -> DataFrame:
    """Per KST day and tenant: questions, labelled, stock and clicked questions, stock share."""
    labels = stock_labels.groupBy("conv_id").agg(
        F.lit(True).alias("labelled"), F.max((F.col("ensemble") == "o").cast("int")).alias("is_stock")
    )
    clicks = click_flags.groupBy("conv_id").agg(F.max((F.col("clicked") == "o").cast("int")).alias("is_clicked"))
    q = conv_log.where(F.col("qa") == "Q").select("conv_id", "day", "tenant_id")
    joined = q.join(labels, "conv_id", "left").join(clicks, "conv_id", "left")
    agg = joined.groupBy("day", "tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        _count_if(F.col("labelled")).alias("labelled"),
        _count_if(F.col("is_stock") == 1).alias("stock"),
        _count_if(F.col("is_clicked") == 1).alias("clicked"),
    )
    share = F.when(F.col("labelled") > 0, F.col("stock") / F.col("labelled"))
    return agg.withColumn("stock_share", share.cast("double"))
