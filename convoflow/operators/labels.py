"""Labelling stored questions: pending rows, the ticker dictionary, and the
decision rule (one-word questions by dictionary, the rest by a scorer).

The rule is split so that the expensive scorer only sees the rows it decides:
one-word and null questions never reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators.scores import encoder_vote, latest_scores, llm_reply
from convoflow.operators.sequence import sized

# Largest dictionary joined as a broadcast side; a larger one is shuffled.
DICTIONARY_ROWS = 200_000


def clean_tickers(tickers: DataFrame) -> DataFrame:
    """Distinct ticker values of rows with no null column (values kept exactly)."""
    return tickers.dropna(how="any").select("ticker").distinct()


def ticker_names(tickers: DataFrame) -> DataFrame:
    """Distinct ticker values of complete rows whose kind is ``name``."""
    return tickers.dropna(how="any").where(F.col("kind") == "name").select("ticker").distinct()


def pending(conv_log: DataFrame, stock_labels: DataFrame, click_flags: DataFrame) -> DataFrame:
    """Stored rows that are not answers and lack a stock label or a click flag.

    Each label table is reduced to its distinct ids before the join, so a
    repeated label row never multiplies a question.
    """
    labelled = stock_labels.select("conv_id").distinct().withColumn("_has_label", F.lit(True))
    flagged = click_flags.select("conv_id").distinct().withColumn("_has_flag", F.lit(True))
    rows = conv_log.where(~F.col("qa").eqNullSafe("A"))
    out = (
        rows.join(labelled, "conv_id", "left")
        .join(flagged, "conv_id", "left")
        .withColumn("needs_label", F.col("_has_label").isNull())
        .withColumn("needs_flag", F.col("_has_flag").isNull())
        .drop("_has_label", "_has_flag")
    )
    return out.where(F.col("needs_label") | F.col("needs_flag"))


def ticker_hit(df: DataFrame, tickers: DataFrame, text: str = "content", out: str = "hit") -> DataFrame:
    """Add ``stripped`` (one trailing topic word removed) and ``out``: stripped is a dictionary entry.

    The dictionary is joined as a broadcast side after its size is checked.
    """
    dictionary = clean_tickers(tickers).select(F.col("ticker").alias("_stripped"), F.lit(True).alias("_hit"))
    with_stripped = df.withColumn("stripped", C.strip_suffix(text))
    joined = with_stripped.join(
        sized(dictionary, DICTIONARY_ROWS), with_stripped["stripped"] == dictionary["_stripped"], "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_stripped", "_hit")


def decide(
    questions: DataFrame,
    tickers: DataFrame,
    scorer,
) -> DataFrame:
    """Add ``ensemble`` and ``clicked`` to pending questions.

    Null content gives x, x. A one-token text is decided by the dictionary (its
    text less one trailing topic word equals an entry); longer texts by
    ``scorer``, a function DataFrame -> DataFrame adding ``vote`` (o/x, null
    treated as x) to the rows it gets. Only multi-token rows are scored.
    """
    base = questions.withColumn("_tokens", C.count_tokens("content"))
    one_word = base.where(F.col("content").isNull() | (F.col("_tokens") == 1))
    others = base.where(F.col("content").isNotNull() & (F.col("_tokens") != 1))

    by_dictionary = ticker_hit(one_word, tickers).select(
        *questions.columns,
        F.when(F.col("content").isNotNull() & F.col("hit"), F.lit("o")).otherwise(F.lit("x")).alias("ensemble"),
    )
    by_scorer = scorer(others).select(
        *questions.columns, F.when(F.col("vote") == "o", F.lit("o")).otherwise(F.lit("x")).alias("ensemble")
    )
    return by_dictionary.unionByName(by_scorer).withColumn("clicked", C.click_flag("content"))


def stored_encoder_scorer(model_scores: DataFrame):
    """Scorer from the stored encoder logits: the vote of each question's latest score."""
    votes = latest_scores(model_scores).select("conv_id", encoder_vote("enc_logits").alias("vote"))

    def score(df: DataFrame) -> DataFrame:
        return df.join(votes, "conv_id", "left")

    return score


def classify_pending(
    conv_log: DataFrame,
    stock_labels: DataFrame,
    click_flags: DataFrame,
    tickers: DataFrame,
    scorer,
    keep=None,
) -> DataFrame:
    """Labels of every pending question: conv_id, ensemble, clicked, user_id, needs_label, needs_flag.

    ``keep`` (DataFrame -> DataFrame) may persist the pending questions, as both ways to decide read them.
    """
    todo = pending(conv_log, stock_labels, click_flags).select(
        "conv_id", "content", "user_id", "needs_label", "needs_flag"
    )
    todo = todo if keep is None else keep(todo)
    return decide(todo, tickers, scorer).select(
        "conv_id", "ensemble", "clicked", "user_id", "needs_label", "needs_flag"
    )


def fill_votes(stock_labels: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Label rows with their missing encoder and language-model votes taken from each question's latest scores.

    Votes already stored stay, and so does ``ensemble``. Logits that are not two numbers give no vote.
    """
    numbers = ~F.exists("enc_logits", F.isnan)
    votes = latest_scores(model_scores).select(
        "conv_id",
        F.when(numbers, encoder_vote("enc_logits")).alias("_enc"),
        llm_reply("llm_raw").alias("_llm"),
    )
    return stock_labels.join(votes, "conv_id", "left").select(
        "conv_id", "ensemble", F.coalesce("llm_res", "_llm").alias("llm_res"), F.coalesce("enc_res", "_enc").alias("enc_res")
    )
