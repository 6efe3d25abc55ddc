"""Declared schemas of every table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONV_LOG = _s(
    ("conv_id", StringType()),
    ("date", TimestampType()),
    ("qa", StringType()),
    ("content", StringType()),
    ("user_id", StringType()),
    ("tenant_id", StringType()),
    ("hash_value", StringType()),
    ("hash_ref", StringType()),
    ("day", StringType()),
)
CONV_LOG_COLUMNS = [f.name for f in CONV_LOG.fields]

STOCK_LABELS = _s(
    ("conv_id", StringType()),
    ("ensemble", StringType()),
    ("llm_res", StringType()),
    ("enc_res", StringType()),
)

CLICK_FLAGS = _s(
    ("conv_id", StringType()),
    ("clicked", StringType()),
    ("user_id", StringType()),
)

TICKERS = _s(("ticker", StringType()), ("market", StringType()), ("kind", StringType()))

FEED_RECORDS = _s(
    ("fetch_id", LongType()),
    ("pos", IntegerType()),
    ("tenant", StringType()),
    ("from_utc", TimestampType()),
    ("to_utc", TimestampType()),
    ("fetched_at", TimestampType()),
    ("raw", StringType()),
)

MODEL_SCORES = _s(
    ("conv_id", StringType()),
    ("scored_at", TimestampType()),
    ("enc_logits", ArrayType(DoubleType())),
    ("aux_proba", ArrayType(DoubleType())),
    ("llm_raw", StringType()),
)

TEXT_VECTORS = _s(
    ("vec_id", LongType()),
    ("kind", StringType()),
    ("ref_id", StringType()),
    ("model", StringType()),
    ("text", StringType()),
    ("vec", ArrayType(FloatType())),
)

JUDGED_QUESTIONS = _s(("content", StringType()), ("human_answer", StringType()))

FILE_LOG_ROWS = _s(
    ("file_name", StringType()),
    ("file_mtime", TimestampType()),
    ("row_idx", LongType()),
    ("date", StringType()),
    ("qa", StringType()),
    ("content", StringType()),
    ("user_id", StringType()),
)

FEED_RESPONSES = _s(
    ("response_id", LongType()),
    ("tenant", StringType()),
    ("from_utc", TimestampType()),
    ("to_utc", TimestampType()),
    ("requested_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# Export files already loaded by the streaming file load (one row per file name).
LOADED_FILES = _s(("file_name", StringType()), ("file_mtime", TimestampType()))

# Business days that may hold unlabelled questions (written before each log append).
PENDING_DAYS = _s(("day", StringType()))

TABLES: dict[str, StructType] = {
    "conv_log": CONV_LOG,
    "stock_labels": STOCK_LABELS,
    "click_flags": CLICK_FLAGS,
    "tickers": TICKERS,
    "feed_records": FEED_RECORDS,
    "model_scores": MODEL_SCORES,
    "text_vectors": TEXT_VECTORS,
    "judged_questions": JUDGED_QUESTIONS,
    "file_log_rows": FILE_LOG_ROWS,
    "feed_responses": FEED_RESPONSES,
    "loaded_files": LOADED_FILES,
    "pending_days": PENDING_DAYS,
}

# Parsed feed record (one JSON object of the log feed), values kept as text.
FEED_FIELDS = ["Q", "A", "date", "user_id", "tenant_id"]
REQUIRED_KEYS = ["Q", "A", "date", "user_id"]

SPAN = ArrayType(
    StructType(
        [
            StructField("term", StringType(), True),
            StructField("start", IntegerType(), True),
            StructField("end", IntegerType(), True),
        ]
    )
)

__all__ = [
    "ArrayType",
    "BooleanType",
    "DoubleType",
    "LongType",
    "StringType",
    "StructType",
    "TimestampType",
]
