"""Question text jobs: dictionary, filters, tokens, spans; each takes (spark, tables folder)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.functions import dictionary as D
from convoflow.operators import labels as L
from convoflow.operators import text as T
from convoflow.operators import usage as U
from convoflow.plans.store import materialise
from convoflow.sources.tables import Tables


def load_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Clean dictionary of stock names and codes."""
    return L.clean_tickers(Tables(spark, base).tickers)


LOAD_TICKERS_SQL = """
SELECT DISTINCT ticker FROM tickers WHERE ticker IS NOT NULL AND market IS NOT NULL AND kind IS NOT NULL
"""


def pending_questions(spark: SparkSession, base: str) -> DataFrame:
    """Stored questions still missing a stock label or a click flag."""
    t = Tables(spark, base)
    return L.pending(t.conv_log, t.stock_labels, t.click_flags).select("conv_id", "needs_label", "needs_flag")


PENDING_QUESTIONS_SQL = """
SELECT conv_id, needs_label, needs_flag FROM (
  SELECT conv_id,
         conv_id NOT IN (SELECT conv_id FROM stock_labels) AS needs_label,
         conv_id NOT IN (SELECT conv_id FROM click_flags) AS needs_flag
  FROM conv_log WHERE qa IS DISTINCT FROM 'A')
WHERE needs_label OR needs_flag
"""


def ticker_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Whether a question, less one trailing topic word, is exactly a dictionary entry."""
    t = Tables(spark, base)
    qs = T.questions(t.conv_log).select("conv_id", "content")
    return L.ticker_hit(qs, t.tickers).select("conv_id", "stripped", "hit")


def click_flag(spark: SparkSession, base: str) -> DataFrame:
    """Questions that came from an in-app click."""
    qs = T.questions(Tables(spark, base).conv_log)
    return qs.select("conv_id", C.click_flag("content").alias("clicked"))


CLICK_FLAG_SQL = r"""
SELECT conv_id, CASE WHEN coalesce(regexp_matches(content, '[\p{L}\p{N}_]\(KR:\p{Nd}+\)'), false) THEN 'o' ELSE 'x' END AS clicked
FROM conv_log WHERE qa = 'Q'
"""


def strip_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Questions with one trailing topic word removed."""
    qs = T.questions(Tables(spark, base).conv_log)
    return qs.select("conv_id", C.strip_suffix("content").alias("stripped"))


STRIP_SUFFIX_SQL = r"""
SELECT conv_id, regexp_replace(content, '(뉴스|주식|정보|분석)(\n?)$', '\2') AS stripped
FROM conv_log WHERE qa = 'Q'
"""


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """White-space separated tokens per question."""
    return T.count_tokens(T.questions(Tables(spark, base).conv_log))


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Stored messages with blank-line, middle-dot and full-stop runs collapsed."""
    log = Tables(spark, base).conv_log.where(F.col("content").isNotNull())
    return log.select("conv_id", C.normalize_text("content").alias("normalized"))


def term_spans(spark: SparkSession, base: str, term: str = T.DEFAULT_TERM) -> DataFrame:
    """Positions of every whole-word occurrence of one term in each question."""
    qs = T.questions(Tables(spark, base).conv_log)
    return qs.select("conv_id", C.term_spans("content", term).alias("spans"))


def contains_term(spark: SparkSession, base: str, terms: list[str] | None = None) -> DataFrame:
    """Whole-word presence of each listed term in each question."""
    terms = T.DEFAULT_TERMS if terms is None else terms
    qs = T.questions(Tables(spark, base).conv_log)
    return qs.select("conv_id", C.contains_terms("content", terms).alias("found"))


def count_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary names counted with removal of each found name."""
    t = Tables(spark, base)
    qs = T.questions(t.conv_log).select("conv_id", "content")
    keep = partial(materialise, spark, label="dictionary-part")
    return D.count_patterns(qs, "content", L.ticker_names(t.tickers), "count", keep).select("conv_id", "count")


def dictionary_spans(spark: SparkSession, base: str) -> DataFrame:
    """Non-overlapping whole-word dictionary matches with positions."""
    t = Tables(spark, base)
    qs = T.questions(t.conv_log).select("conv_id", "content")
    keep = partial(materialise, spark, label="dictionary-part")
    return D.dictionary_spans(qs, "content", L.clean_tickers(t.tickers), "spans", keep).select("conv_id", "spans")


def _about_stocks(t: Tables, questions: DataFrame) -> DataFrame:
    """Questions labelled or clicked as stock questions, with ``is_clicked`` (true or null)."""
    stock = t.stock_labels.where("ensemble = 'o'").select("conv_id", F.lit(True).alias("is_stock")).distinct()
    clicked = t.click_flags.where("clicked = 'o'").select("conv_id", F.lit(True).alias("is_clicked")).distinct()
    return questions.join(stock, "conv_id", "left").join(clicked, "conv_id", "left").where("is_stock or is_clicked")


def _with_spans(spark: SparkSession, t: Tables, questions: DataFrame) -> DataFrame:
    """Questions with their dictionary matches (``spans``) and the dictionary entries that they name (``entries``)."""
    keep = partial(materialise, spark, label="dictionary-part")
    found = D.dictionary_spans(L.ticker_hit(questions, t.tickers), "content", L.clean_tickers(t.tickers), "spans", keep)
    whole = F.when((C.count_tokens("content") == 1) & F.col("hit"), F.array("stripped")).otherwise(F.array().cast("array<string>"))
    return found.withColumn("entries", F.array_union(F.transform("spans", lambda s: s["term"]), whole))


def asked_stocks(spark: SparkSession, base: str) -> DataFrame:
    """Questions, users and clicks per day and dictionary entry, of questions labelled or clicked as stock questions."""
    t = Tables(spark, base)
    asked = T.questions(t.conv_log).where("content is not null").select("conv_id", "day", "user_id", "content")
    found = _with_spans(spark, t, _about_stocks(t, asked))
    return found.select("day", "user_id", "is_clicked", F.explode("entries").alias("ticker")).groupBy("day", "ticker").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("user_id").alias("users"),
        F.count("is_clicked").alias("clicks"),
    )


def rising_stocks(spark: SparkSession, base: str) -> DataFrame:
    """Stocks by how much more users ask about them than in the week before, per day; a code counts as its name."""
    t = Tables(spark, base)
    asked = T.questions(t.conv_log).where("content is not null").select("conv_id", C.day_key("date").alias("day"), "content")
    found = materialise(spark, _with_spans(spark, t, asked), "question-entries")
    mentions = _about_stocks(t, found.select("conv_id", "day", "entries")).select("conv_id", "day", F.explode("entries").alias("ticker"))
    first_day = t.conv_log.agg(C.day_key(F.min("date")).alias("day")).first()["day"]
    return U.rising_stocks(mentions, U.code_names(found), first_day)


def drop_matching(spark: SparkSession, base: str, keyword: str = T.DEFAULT_DROP_PATTERN) -> DataFrame:
    """Questions that do not match a regular expression."""
    return T.drop_matching(T.questions(Tables(spark, base).conv_log), keyword).select("conv_id", "content")


DROP_MATCHING_SQL = """
SELECT conv_id, content FROM conv_log
WHERE qa = 'Q' AND (content IS NULL OR NOT regexp_matches(content, '오류|로그인'))
"""


def drop_theme_words(spark: SparkSession, base: str, exceptions: list[str] | None = None) -> DataFrame:
    """Questions without a sector or theme word, or with an exception phrase."""
    return T.drop_theme_words(T.questions(Tables(spark, base).conv_log), exceptions).select("conv_id", "content")


DROP_THEME_WORDS_SQL = r"""
SELECT conv_id, content FROM conv_log
WHERE qa = 'Q' AND (content IS NULL OR NOT regexp_matches(content, '주($|[^\p{L}\p{N}_])')
                    OR contains(content, '다음 주') OR contains(content, '이번 주'))
"""


def drop_keywords_except(
    spark: SparkSession, base: str, keywords: list[str] | None = None, exceptions: list[str] | None = None
) -> DataFrame:
    """Questions without a listed keyword as a word, or with an exception phrase."""
    qs = T.questions(Tables(spark, base).conv_log)
    return T.drop_keywords_except(qs, keywords, exceptions).select("conv_id", "content")
