"""Audit reports over a folder of tables; each job takes (spark, tables folder).

The SQL constants beside some jobs state the same result in plain SQL over
tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators import audit as A
from convoflow.operators import pairs, usage
from convoflow.sources.tables import Tables


def qa_link_stats(spark: SparkSession, base: str) -> DataFrame:
    """How well stored answers link to their questions."""
    return A.qa_link_stats(Tables(spark, base).conv_log)


QA_LINK_STATS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE qa = 'Q') AS questions,
       count(*) FILTER (WHERE qa = 'A') AS answers,
       count(*) FILTER (WHERE qa = 'A' AND hash_ref IS NOT NULL) AS answers_linked,
       count(*) FILTER (WHERE qa = 'A' AND hash_ref IS NULL) AS answers_unlinked
FROM conv_log
"""


def coverage_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Rows, fingerprinted rows and referencing rows per exact role text."""
    return A.coverage_by_role(Tables(spark, base).conv_log)


COVERAGE_BY_ROLE_SQL = """
SELECT qa, count(*) AS rows, count(hash_value) AS with_hash, count(hash_ref) AS with_ref
FROM conv_log GROUP BY qa
"""


def duplicate_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints stored more than once."""
    return A.duplicate_hashes(Tables(spark, base).conv_log)


DUPLICATE_HASHES_SQL = """
SELECT hash_value, count(*) AS rows FROM conv_log
WHERE hash_value IS NOT NULL GROUP BY hash_value HAVING count(*) > 1
"""


def top_duplicate_hashes(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The most repeated fingerprints."""
    return A.top_duplicate_hashes(Tables(spark, base).conv_log, k)


TOP_DUPLICATE_HASHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, hash_value) AS INTEGER) AS rank, hash_value, rows
FROM (SELECT hash_value, count(*) AS rows FROM conv_log
      WHERE hash_value IS NOT NULL GROUP BY hash_value HAVING count(*) > 1)
ORDER BY rank LIMIT 5
"""


def id_pattern_counts(spark: SparkSession, base: str, pattern: str = "long") -> DataFrame:
    """Stored rows per id class."""
    return A.id_pattern_counts(Tables(spark, base).conv_log, pattern)


_ID_CLASS_SQL = """CASE WHEN regexp_full_match(conv_id, '[0-9]{8}_[0-9]{5,}') THEN 'normal'
     WHEN regexp_full_match(conv_id, '[0-9]{8}_[^_]{11,}_[a-f0-9]+') THEN 'with_hash' ELSE 'other' END"""

ID_PATTERN_COUNTS_SQL = f"""
SELECT c.id_class, count(l.conv_id) AS rows
FROM (VALUES ('normal'), ('with_hash'), ('other')) c(id_class)
LEFT JOIN (SELECT conv_id, {_ID_CLASS_SQL} AS id_class FROM conv_log) l USING (id_class)
GROUP BY c.id_class
"""


def classify_conv_id(spark: SparkSession, base: str) -> DataFrame:
    """Class of every stored id under both malformed-id definitions."""
    return A.classify_conv_id(Tables(spark, base).conv_log)


CLASSIFY_CONV_ID_SQL = f"""
SELECT conv_id, {_ID_CLASS_SQL} AS class_long,
  CASE WHEN regexp_full_match(conv_id, '[0-9]{{8}}_[0-9]{{5,}}') THEN 'normal'
       WHEN regexp_full_match(conv_id, '[0-9]{{8}}_[a-zA-Z0-9]+_[a-f0-9]{{8}}') THEN 'with_hash'
       ELSE 'other' END AS class_legacy
FROM conv_log
"""


def unlinked_answers(spark: SparkSession, base: str) -> DataFrame:
    """Stored answers without a question reference."""
    return A.unlinked_answers(Tables(spark, base).conv_log)


UNLINKED_ANSWERS_SQL = "SELECT * FROM conv_log WHERE qa = 'A' AND hash_ref IS NULL"


def recent_messages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The latest stored messages with short previews."""
    return A.recent_messages(Tables(spark, base).conv_log, k)


RECENT_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST, conv_id) AS INTEGER) AS rank,
       conv_id, date, qa, left(content, 50) AS preview, coalesce(left(hash_value, 8), 'NULL') AS hash8
FROM conv_log ORDER BY rank LIMIT 10
"""


def recent_unlinked(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The latest answers without a question reference."""
    return A.recent_unlinked(Tables(spark, base).conv_log, k)


RECENT_UNLINKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST, conv_id) AS INTEGER) AS rank,
       conv_id, date, left(content, 30) AS preview, coalesce(left(hash_value, 8), 'NULL') AS hash8
FROM conv_log WHERE qa = 'A' AND hash_ref IS NULL ORDER BY rank LIMIT 5
"""


def busiest_days(spark: SparkSession, base: str, k: int = 10, year: str = "2025") -> DataFrame:
    """Id prefixes with the most stored rows."""
    return A.busiest_days(Tables(spark, base).conv_log, k, year)


BUSIEST_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, prefix) AS INTEGER) AS rank, prefix, rows
FROM (SELECT split_part(conv_id, '_', 1) AS prefix, count(*) AS rows FROM conv_log
      WHERE starts_with(conv_id, '2025') AND contains(conv_id, '_') GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def id_samples(spark: SparkSession, base: str, pattern: str = "long") -> DataFrame:
    """First ids of each class, for review before a repair."""
    return A.id_samples(Tables(spark, base).conv_log, pattern)


ID_SAMPLES_SQL = f"""
SELECT id_class, rank, conv_id FROM (
  SELECT id_class, conv_id, CAST(row_number() OVER (PARTITION BY id_class ORDER BY conv_id) AS INTEGER) AS rank
  FROM (SELECT conv_id, {_ID_CLASS_SQL} AS id_class FROM conv_log))
WHERE rank <= CASE WHEN id_class = 'normal' THEN 5 ELSE 10 END
"""


def daily_question_stats(spark: SparkSession, base: str) -> DataFrame:
    """Questions, labelled, stock and clicked questions per KST day and tenant."""
    t = Tables(spark, base)
    return A.daily_question_stats(t.conv_log, t.stock_labels, t.click_flags).select(
        "day", "tenant_id", "questions", "labelled", "stock", "clicked", "stock_share"
    )


DAILY_QUESTION_STATS_SQL = """
SELECT day, tenant_id, count(*) AS questions,
  count(*) FILTER (WHERE conv_id IN (SELECT conv_id FROM stock_labels)) AS labelled,
  count(*) FILTER (WHERE conv_id IN (SELECT conv_id FROM stock_labels WHERE ensemble = 'o')) AS stock,
  count(*) FILTER (WHERE conv_id IN (SELECT conv_id FROM click_flags WHERE clicked = 'o')) AS clicked,
  CAST(count(*) FILTER (WHERE conv_id IN (SELECT conv_id FROM stock_labels WHERE ensemble = 'o')) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE conv_id IN (SELECT conv_id FROM stock_labels)), 0) AS stock_share
FROM conv_log WHERE qa = 'Q' GROUP BY day, tenant_id
"""


def hash_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint coverage of the stored log."""
    return A.hash_coverage(Tables(spark, base).conv_log)


HASH_COVERAGE_SQL = """
SELECT count(*) AS total_rows, count(hash_value) AS with_hash, count(*) - count(hash_value) AS without_hash,
       count(DISTINCT hash_value) AS distinct_hashes, count(*) FILTER (WHERE hash_ref IS NULL) AS null_refs,
       count(hash_value) - count(DISTINCT hash_value) AS repeated_hashes
FROM conv_log
"""


def cleanup_preview(spark: SparkSession, base: str) -> DataFrame:
    """Dry-run counts of a repair; changes nothing."""
    return A.cleanup_preview(Tables(spark, base).conv_log)


CLEANUP_PREVIEW_SQL = """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE hash_value IS NULL) AS null_hash,
  count(*) FILTER (WHERE regexp_full_match(conv_id, '[0-9]{8}_[0-9]{5,}')) AS normal_ids,
  count(*) FILTER (WHERE regexp_full_match(conv_id, '[0-9]{8}_[^_]{11,}_[a-f0-9]+')
                    AND NOT regexp_full_match(conv_id, '[0-9]{8}_[0-9]{5,}')) AS long_bad,
  count(*) FILTER (WHERE regexp_full_match(conv_id, '[0-9]{8}_[a-zA-Z0-9]+_[a-f0-9]{8}')
                    AND NOT regexp_full_match(conv_id, '[0-9]{8}_[0-9]{5,}')) AS legacy_bad,
  count(*) FILTER (WHERE NOT regexp_full_match(conv_id, '[0-9]{8}_[0-9]{5,}')) AS strict_bad
FROM conv_log
"""


def conv_id_parts(spark: SparkSession, base: str) -> DataFrame:
    """Stored ids split into day and sequence, rebuilt and compared."""
    log = Tables(spark, base).conv_log
    rebuilt = C.make_conv_id(C.id_day("conv_id"), C.id_seq("conv_id"))
    return log.select(
        "conv_id",
        C.id_day("conv_id").alias("id_day"),
        C.id_seq("conv_id").alias("seq"),
        rebuilt.alias("rebuilt"),
        (rebuilt == F.col("conv_id")).alias("round_trip"),
    )


CONV_ID_PARTS_SQL = """
SELECT conv_id, id_day, seq,
  CASE WHEN seq IS NOT NULL THEN id_day || '_' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') END AS rebuilt,
  CASE WHEN seq IS NOT NULL THEN (id_day || '_' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0')) = conv_id END AS round_trip
FROM (SELECT conv_id,
        CASE WHEN regexp_full_match(conv_id, '[0-9]{8}_[0-9]+') THEN left(conv_id, 8) END AS id_day,
        CASE WHEN regexp_full_match(conv_id, '[0-9]{8}_[0-9]+') THEN TRY_CAST(substr(conv_id, 10) AS BIGINT) END AS seq
      FROM conv_log)
"""


def day_key(spark: SparkSession, base: str) -> DataFrame:
    """Each stored message's id day against the KST day of its time."""
    log = Tables(spark, base).conv_log
    local = C.day_key("date")
    prefix = F.when(F.col("conv_id").rlike(r"^[0-9]{8}_"), F.substring("conv_id", 1, 8))
    return log.select("conv_id", local.alias("local_day"), prefix.alias("prefix_day"), (local == prefix).alias("agrees"))


DAY_KEY_SQL = """
SELECT conv_id, local_day, prefix_day, local_day = prefix_day AS agrees FROM (
  SELECT conv_id, strftime(CAST(date AS TIMESTAMP) + INTERVAL 9 HOUR, '%Y%m%d') AS local_day,
         CASE WHEN regexp_matches(conv_id, '^[0-9]{8}_') THEN left(conv_id, 8) END AS prefix_day
  FROM conv_log)
"""


def scan_day(spark: SparkSession, base: str, day: str = "20250815") -> DataFrame:
    """All stored messages of one business day, selected by id prefix."""
    log = Tables(spark, base).conv_log
    return log.where(F.col("conv_id").startswith(f"{day}_"))


SCAN_DAY_SQL = "SELECT * FROM conv_log WHERE starts_with(conv_id, '20250815_')"


def ordered_extract(spark: SparkSession, base: str, day: str | None = None, limit: int = 0) -> DataFrame:
    """Stored messages of an optional KST date, newest first, optionally limited."""
    log = Tables(spark, base).conv_log
    return A.ordered_extract(log, day, limit)


ORDERED_EXTRACT_SQL = """
SELECT row_number() OVER (ORDER BY date DESC NULLS FIRST, conv_id) AS rank, * FROM conv_log
"""


def content_hash(spark: SparkSession, base: str) -> DataFrame:
    """Each stored fingerprint recomputed from stored values and compared."""
    log = Tables(spark, base).conv_log
    recomputed = C.content_hash("user_id", "content", C.local_text("date"))
    return log.select(
        "conv_id",
        recomputed.alias("recomputed"),
        F.when(F.col("hash_value").isNotNull(), recomputed == F.col("hash_value")).alias("matches"),
    )


def preview(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Shortened texts and fingerprints for reports."""
    log = Tables(spark, base).conv_log
    return log.select("conv_id", C.preview("content", n).alias("preview"), C.hash8("hash_value").alias("hash8"))


PREVIEW_SQL = """
SELECT conv_id, CASE WHEN length(content) > 100 THEN left(content, 100) || '...' ELSE content END AS preview,
       coalesce(left(hash_value, 8), 'NULL') AS hash8
FROM conv_log
"""


def pair_by_hash(spark: SparkSession, base: str) -> DataFrame:
    """Each stored question with its answer, through the answer's reference."""
    return pairs.pair_by_hash(Tables(spark, base).conv_log)


PAIR_BY_HASH_SQL = """
WITH a AS (
  SELECT hash_ref, conv_id, hash_value, content,
         row_number() OVER (PARTITION BY hash_ref ORDER BY date DESC NULLS FIRST, conv_id) AS r
  FROM conv_log WHERE qa = 'A' AND hash_ref IS NOT NULL)
SELECT q.conv_id AS conv_id_q, a.conv_id AS conv_id_a, q.date, q.user_id, q.tenant_id,
  CASE WHEN length(q.content) > 100 THEN left(q.content, 100) || '...' ELSE q.content END AS question,
  CASE WHEN length(a.content) > 100 THEN left(a.content, 100) || '...' ELSE a.content END AS answer,
  q.hash_value AS hash_value_q, a.hash_value AS hash_value_a, a.hash_ref
FROM conv_log q JOIN a ON a.hash_ref = q.hash_value AND a.r = 1
WHERE q.qa = 'Q' AND q.hash_value IS NOT NULL
"""


def pair_by_time(spark: SparkSession, base: str, query: str | None = None, user: str | None = None) -> DataFrame:
    """Questions paired with the next answer of the same user within five minutes."""
    return pairs.pair_by_time(Tables(spark, base).conv_log, query=query, user=user)


PAIR_BY_TIME_SQL = """
WITH m AS (
  SELECT user_id, conv_id, qa, content, date,
         lag(qa) OVER w AS p_qa, lag(conv_id) OVER w AS p_id, lag(content) OVER w AS p_content, lag(date) OVER w AS p_date
  FROM conv_log WHERE qa IN ('Q', 'A')
  WINDOW w AS (PARTITION BY user_id ORDER BY date, conv_id))
SELECT user_id, p_id AS conv_id_q, conv_id AS conv_id_a, p_content AS question, content AS answer,
       p_date AS question_time, date AS answer_time
FROM m WHERE qa = 'A' AND p_qa = 'Q' AND epoch_us(date) - epoch_us(p_date) < 300000000
"""


def user_sessions(spark: SparkSession, base: str, gap: dt.timedelta = usage.SESSION_GAP) -> DataFrame:
    """Conversations of each known user: how long they talk, and how often about stocks."""
    t = Tables(spark, base)
    return usage.user_sessions(t.conv_log, t.stock_labels, gap)


USER_SESSIONS_SQL = """
WITH m AS (
  SELECT user_id, date, qa, conv_id IN (SELECT conv_id FROM stock_labels WHERE ensemble = 'o') AS is_stock,
         epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY user_id ORDER BY date)) <= 1800000000 AS goes_on
  FROM conv_log WHERE user_id <> 'UNKNOWN'),
n AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY date) AS session FROM m)
SELECT user_id, min(date) AS started, max(date) AS ended, count(*) AS messages,
       count(*) FILTER (WHERE qa = 'Q') AS questions, count(*) FILTER (WHERE qa = 'Q' AND is_stock) AS stock_questions
FROM n GROUP BY user_id, session
"""
