"""Pairing stored questions with their answers.

``pair_by_hash`` follows the answer's reference to its question's fingerprint.
``pair_by_time`` is an as-of join with a tolerance: each answer pairs with the
pending question of its user when it came less than five minutes earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.functions import core as C

PAIR_TEXT_CHARS = 100
PAIR_WINDOW_SECONDS = 300
# Time slice used to spread one user's messages over many tasks; any length of
# at least the pairing window gives the same pairs.
PAIR_SLICE_SECONDS = 3600


def pair_by_hash(conv_log: DataFrame, n: int = PAIR_TEXT_CHARS) -> DataFrame:
    """One row per answered question: the answer first by (date desc nulls first, conv_id).

    Answers are first reduced to one per reference with a partial min-by
    aggregate, so a hot reference costs no single task; then the questions are
    joined on their fingerprint.
    """
    answers = conv_log.where((F.col("qa") == "A") & F.col("hash_ref").isNotNull())
    # The first answer in (date desc nulls first, conv_id) order is the minimum
    # of (has a date, -date, conv_id), so no sort is needed.
    key = F.struct(
        F.col("date").isNotNull().alias("k0"),
        (-F.unix_micros("date")).alias("k1"),
        F.col("conv_id").alias("k2"),
    )
    best = answers.groupBy(F.col("hash_ref").alias("hash_value")).agg(
        F.min_by(F.struct("conv_id", "hash_value", "content", "hash_ref"), key).alias("a")
    )
    qs = conv_log.where((F.col("qa") == "Q") & F.col("hash_value").isNotNull())
    joined = qs.join(best, "hash_value", "inner")
    return joined.select(
        F.col("conv_id").alias("conv_id_q"),
        F.col("a.conv_id").alias("conv_id_a"),
        "date",
        "user_id",
        "tenant_id",
        C.preview("content", n).alias("question"),
        C.preview("a.content", n).alias("answer"),
        F.col("hash_value").alias("hash_value_q"),
        F.col("a.hash_value").alias("hash_value_a"),
        F.col("a.hash_ref").alias("hash_ref"),
    )


def pair_by_time(
    conv_log: DataFrame,
    query: str | None = None,
    user: str | None = None,
    window_seconds: int = PAIR_WINDOW_SECONDS,
    slice_seconds: int = PAIR_SLICE_SECONDS,
) -> DataFrame:
    """Answers paired with their user's pending question within ``window_seconds``.

    Only answers and qualifying questions change the pending state, so after
    keeping those rows an answer's predecessor in (date, conv_id) order is the
    pending question exactly when that predecessor is a question.

    Skew: one user may own a large share of the log, so rows are windowed per
    (user, time slice) rather than per user. The predecessor of a slice's
    first row is the last row of the previous slice; an older predecessor is
    at least one slice (>= the pairing window) away and cannot pair, so it is
    never needed.
    """
    if slice_seconds < window_seconds:
        raise ValueError("slice_seconds must be at least window_seconds")
    rows = conv_log
    if user is not None:
        rows = rows.where(F.col("user_id") == user)
    is_q = F.col("qa") == "Q"
    if query is not None:
        is_q = is_q & (F.col("content") == query)
    micros = F.unix_micros("date")
    rows = rows.where(F.col("date").isNotNull() & ((F.col("qa") == "A") | is_q)).select(
        "user_id",
        "conv_id",
        "qa",
        "content",
        "date",
        F.floor(micros / F.lit(slice_seconds * 1_000_000)).alias("slice"),
    )
    order = ["date", "conv_id"]
    w = Window.partitionBy("user_id", "slice").orderBy(*order)
    msg = F.struct("date", "conv_id", "qa", "content")
    with_prev = rows.withColumn("prev", F.lag(msg).over(w))

    # last row of every (user, slice), keyed for the next slice
    last = rows.groupBy("user_id", "slice").agg(F.max_by(msg, F.struct(*order)).alias("carry"))
    last = last.select("user_id", (F.col("slice") + 1).alias("slice"), "carry")

    answers = with_prev.where(F.col("qa") == "A").join(last, ["user_id", "slice"], "left")
    prev = F.coalesce(F.col("prev"), F.col("carry"))
    answers = answers.withColumn("p", prev)
    elapsed = F.unix_micros("date") - F.unix_micros("p.date")
    paired = answers.where((F.col("p.qa") == "Q") & (elapsed < window_seconds * 1_000_000))
    return paired.select(
        "user_id",
        F.col("p.conv_id").alias("conv_id_q"),
        F.col("conv_id").alias("conv_id_a"),
        F.col("p.content").alias("question"),
        F.col("content").alias("answer"),
        F.col("p.date").alias("question_time"),
        F.col("date").alias("answer_time"),
    )
