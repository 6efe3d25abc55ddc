"""Repairs that join the log with itself: copies under several ids, and answers without a question.

Nothing here writes; ``plans.repairs`` stores the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.functions import patterns as P
from convoflow.operators.sequence import ordered_sequence, sized


def message_key(user: str = "user_id", content: str = "content", at: str = "date") -> Column:
    """A hash of the values that a fingerprint stands for; null differs from any text."""
    return F.md5(F.to_json(F.struct(F.col(user).alias("user"), F.col(content).alias("content"), F.unix_micros(at).alias("at"))))


def copies(conv_log: DataFrame) -> DataFrame:
    """Rows to delete because another row holds the same message: conv_id, hash_value, day, kept_id and kept_hash.

    Of equal messages one with a fingerprint stays, if there is one, and of those the one with the
    smallest id. The group's survivor comes from a partial minimum, so a message stored very
    often costs no single task.
    """
    keyed = conv_log.select("conv_id", "hash_value", "day", message_key().alias("key"))
    first = F.min(F.struct(F.col("hash_value").isNull().alias("unhashed"), "conv_id", "hash_value")).alias("kept")
    groups = keyed.groupBy("key").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("key", F.col("kept.conv_id").alias("kept_id"), F.col("kept.hash_value").alias("kept_hash"))
    return keyed.join(sized(groups), "key").where("conv_id != kept_id").drop("key")


def moved_references(kept_log: DataFrame, deleted: DataFrame) -> DataFrame:
    """hash_ref and new_ref for fingerprints that only deleted rows had, with their survivor's fingerprint."""
    gone = deleted.where("hash_value IS NOT NULL").groupBy("hash_value").agg(F.min("kept_hash").alias("new_ref")).where("hash_value != new_ref")
    still = kept_log.select("hash_value").join(sized(gone.select("hash_value")), "hash_value", "left_semi").distinct()
    return gone.join(still, "hash_value", "left_anti").withColumnRenamed("hash_value", "hash_ref")


def with_references(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """``rows`` with ``new_ref`` in place of the ``hash_ref`` that ``moved`` lists; all else as it is."""
    new = F.coalesce(F.col("new_ref"), F.col("hash_ref"))
    return rows.join(sized(moved), "hash_ref", "left").withColumn("hash_ref", new).select(*rows.columns)


def inherited(labels: DataFrame, deleted: DataFrame) -> DataFrame:
    """A label table without deleted ids: their rows pass to the survivor if it has none of its own.

    Of several deleted copies with rows, those of the smallest id pass on.
    """
    ids = deleted.select("conv_id", "kept_id")
    own = labels.select(F.col("conv_id").alias("kept_id")).distinct()
    orphans = labels.join(sized(ids), "conv_id").join(own, "kept_id", "left_anti")
    heirs = orphans.groupBy("kept_id").agg(F.min("conv_id").alias("conv_id"))
    passed = orphans.join(heirs, ["kept_id", "conv_id"], "left_semi").withColumn("conv_id", F.col("kept_id")).select(*labels.columns)
    return labels.join(sized(ids), "conv_id", "left_anti").select(*labels.columns).unionByName(passed)


def relinked_answers(conv_log: DataFrame) -> DataFrame:
    """Every answer that refers to no stored question: conv_id, old_ref, hash_ref, linked and day.

    A question and its answer share user and time. An answer is linked if the questions with its
    user and time have exactly one fingerprint between them; otherwise its reference stays.
    """
    questions = conv_log.where("qa = 'Q' AND hash_value IS NOT NULL").select("user_id", "date", "hash_value")
    answers = conv_log.where("qa = 'A'").select("conv_id", "user_id", "date", "hash_ref", "day")
    loose = answers.join(questions.select(F.col("hash_value").alias("hash_ref")).distinct(), "hash_ref", "left_anti")
    wanted = sized(loose.select("user_id", "date").distinct())
    unique = questions.join(wanted, ["user_id", "date"], "left_semi").groupBy("user_id", "date").agg(F.min("hash_value").alias("found"), F.max("hash_value").alias("other"))
    unique = unique.where("found = other").drop("other")
    joined = loose.join(unique, ["user_id", "date"], "left")
    return joined.select("conv_id", F.col("hash_ref").alias("old_ref"), F.coalesce("found", "hash_ref").alias("hash_ref"), F.col("found").isNotNull().alias("linked"), "day")


def reconciled(messages: DataFrame, conv_log: DataFrame) -> DataFrame:
    """Per day, how the messages that the feed serves compare with the stored ones.

    A served message is ``stored`` under its fingerprint, or under ``other_hash`` only (an ingest
    would store it twice), or ``missing``. Stored rows that match no served message in either way
    are ``gone``. Equal stored rows are counted before the joins, so a message stored very
    often is one row in them. Rows without a fingerprint get a substitute that matches nothing.
    """
    found = F.lit(True)
    rows = conv_log.select("hash_value", message_key().alias("key"), C.day_key("date").alias("day"))
    rows = rows.withColumn("hash_value", F.coalesce("hash_value", F.concat(F.lit("none-"), "key")))
    rows = rows.groupBy("hash_value", "key", "day").agg(F.count(F.lit(1)).alias("n"))
    served = messages.select("hash_value", message_key("user", "content", "instant").alias("key"), "day").distinct()
    hashes = rows.select("hash_value", found.alias("by_hash")).distinct()
    keys = rows.select("key", found.alias("by_key")).distinct()
    one = served.join(hashes, "hash_value", "left").join(keys, "key", "left")
    one = one.groupBy("hash_value").agg(F.min("day").alias("day"), F.max("by_hash").alias("by_hash"), F.max("by_key").alias("by_key"))
    stored, other = F.col("by_hash").isNotNull(), F.col("by_key").isNotNull()
    kind = F.when(stored, "stored").when(other, "other_hash").otherwise("missing")
    gone = rows.join(served, "hash_value", "left_anti").join(served, "key", "left_anti").select("day", F.lit("gone").alias("kind"), "n")
    every = one.select("day", kind.alias("kind"), F.lit(1).cast("bigint").alias("n")).unionByName(gone)

    def total(*kinds):
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("n"))), F.lit(0))

    counts = [total(name).alias(name) for name in ("stored", "other_hash", "missing", "gone")]
    return every.groupBy("day").agg(total("stored", "other_hash", "missing").alias("served"), *counts)


def new_ids(conv_log: DataFrame, used: DataFrame) -> DataFrame:
    """old_id, new_id, old_day and day of every message whose id is not regular.

    New ids continue each day's numbers after the highest of the ``used`` ids (column ``id``),
    in order of time and old id. Rows are numbered per minute and shifted, so a busy day is no single task.
    """
    odd = conv_log.where(~F.coalesce(F.col("conv_id").rlike(P.RE_ID), F.lit(False)))
    odd = odd.select(F.col("conv_id").alias("old_id"), F.col("day").alias("old_day"), "date", C.day_key("date").alias("day"))
    numbered = ordered_sequence(odd.withColumn("minute", F.date_trunc("minute", "date")), ["day"], ["minute"], ["date", "old_id"])
    highest = used.select(F.substring("id", 1, 8).alias("day"), C.valid_seq("id").alias("top")).groupBy("day").agg(F.max("top").alias("top"))
    new_id = C.make_conv_id("day", F.coalesce("top", F.lit(0)) + F.col("seq"))
    return numbered.join(highest, "day", "left").select("old_id", new_id.alias("new_id"), "old_day", "day")


def renamed(rows: DataFrame, column: str, ids: DataFrame, only: Column | None = None) -> DataFrame:
    """``rows`` with new ids in place of the old ones in ``column``, and their ``day``; ``only`` limits this to some rows."""
    new = ids.select(F.col("old_id").alias(column), "new_id", F.col("day").alias("new_day"))
    changed = F.col("new_id").isNotNull() & (F.lit(True) if only is None else only)
    joined = rows.join(sized(new), column, "left").withColumn("changed", changed)
    values = {column: "new_id", "day": "new_day"}
    return joined.select(*[F.when(F.col("changed"), F.col(values[c])).otherwise(F.col(c)).alias(c) if c in values else c for c in rows.columns])
