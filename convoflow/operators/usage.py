"""How people use the chat: conversations, rising stocks and questions that no passage covers."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from convoflow.functions import core as C
from convoflow.operators.sequence import sized

SESSION_GAP = dt.timedelta(minutes=30)
# Days before a day that its questions are compared with.
WEEK = 7


# ------------------------------------------------------------------- sessions
def user_sessions(conv_log: DataFrame, stock_labels: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per conversation: messages of one user with pauses of at most ``gap``.

    Time is cut into slots as long as the gap. Messages of a user within one slot always belong
    together, so they are combined before the shuffle. Only the slots are put in order: their
    number per user is bounded by the time that the log covers, however much a user writes.
    """
    micros = gap // dt.timedelta(microseconds=1)
    at = F.unix_micros("date")
    known = conv_log.where(~F.col("user_id").eqNullSafe(C.UNKNOWN_USER))
    stock = stock_labels.where("ensemble = 'o'").select("conv_id", F.lit(True).alias("is_stock")).distinct()
    asked = F.col("qa") == "Q"
    slots = (
        known.select("conv_id", "user_id", "date", "qa")
        .join(stock, "conv_id", "left")
        .groupBy("user_id", (at - F.pmod(at, F.lit(max(micros, 1)))).alias("slot"))
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(asked).alias("questions"),
            F.count_if(asked & F.col("is_stock")).alias("stock_questions"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_user))
    begins = slots.withColumn("begins", F.when(pause <= micros, 0).otherwise(1))
    return (
        begins.withColumn("session", F.sum("begins").over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            *[F.sum(name).alias(name) for name in ("messages", "questions", "stock_questions")],
        )
        .drop("session")
    )


# --------------------------------------------------------------------- stocks
def code_names(questions: DataFrame) -> DataFrame:
    """The name (``name``) of every dictionary entry that questions use as its code (``ticker``).

    A code follows its name as in ``name(KR:code)``. Of several names the one in most questions
    counts, and of equally frequent ones the smallest. ``questions`` have conv_id, content and spans.
    """
    text = F.col("content")
    names = F.filter("spans", lambda s: F.substring(text, s["end"] + 1, F.lit(4)) == "(KR:")
    coded = F.filter("spans", lambda s: F.substring(text, s["end"] + 1, F.lit(1)) == ")")
    pairs = questions.select("conv_id", F.explode(names).alias("n"), coded.alias("coded")).select("conv_id", "n", F.explode("coded").alias("c"))
    pairs = pairs.where("c.start = n.end + 4").select("conv_id", F.col("c.term").alias("ticker"), F.col("n.term").alias("name")).distinct()
    best = F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"]
    return pairs.groupBy("ticker", "name").agg(F.count(F.lit(1)).alias("n")).groupBy("ticker").agg(best.alias("name"))


def rising_stocks(mentions: DataFrame, names: DataFrame, first_day: str | None) -> DataFrame:
    """Stocks per day, those first whose questions grew most against the week before.

    ``mentions`` are the entries (conv_id, day, ticker) of questions; ``names`` gives the name that a
    code stands for. Days without a whole week since ``first_day`` are left out, as nothing can
    be said about them.
    """
    stock = F.coalesce("name", "ticker").alias("stock")
    named = mentions.join(sized(names), "ticker", "left").select("conv_id", "day", stock).distinct()
    number = F.unix_date(F.to_date("day", "yyyyMMdd"))
    daily = named.groupBy("day", "stock").agg(F.count(F.lit(1)).alias("questions"))
    before = Window.partitionBy("stock").orderBy(number).rangeBetween(-WEEK, -1)
    growth = F.lit(WEEK) * F.col("questions") - F.col("week")
    return (
        daily.withColumn("week", F.coalesce(F.sum("questions").over(before), F.lit(0)))
        .where(number >= F.unix_date(F.to_date(F.lit(first_day), "yyyyMMdd")) + WEEK)
        .withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(growth.desc(), "stock")))
    )


# ----------------------------------------------------------------- help centre
@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode form NFC: a Hangul syllable is one character, however it was typed."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def one_spaced(text: str) -> F.Column:
    """A text with every run of white space as one space, and none at its ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def help_gaps(conv_log: DataFrame, nearest: DataFrame, threshold: float) -> DataFrame:
    """Question texts whose nearest help passage is further away than ``threshold``.

    ``nearest`` holds the distance of each question vector (vec_id, ref_id) to its nearest passage;
    of several vectors of one question that with the smallest id counts. Texts that differ
    in white space or Unicode form only are one question.
    """
    vectors = nearest.groupBy(F.col("ref_id").alias("conv_id")).agg(F.min_by("distance", "vec_id").alias("distance"))
    asked = conv_log.where("qa = 'Q' AND content IS NOT NULL").select("conv_id", "user_id", "content").join(vectors, "conv_id")
    uncovered = F.col("distance") > F.lit(float(threshold))
    return (
        asked.withColumn("question", composed(one_spaced("content")))
        .groupBy("question")
        .agg(
            F.count(F.lit(1)).alias("asked"),
            F.count_if(uncovered).alias("uncovered"),
            F.count_distinct(F.when(uncovered, F.col("user_id"))).alias("users"),
            F.avg(F.when(uncovered, F.col("distance"))).alias("distance"),
        )
        .where("uncovered > 0")
    )
