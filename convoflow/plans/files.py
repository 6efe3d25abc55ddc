"""Spreadsheet export jobs: typed rows, ids by position, dedup against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convoflow.operators import files as FL
from convoflow.sources.tables import Tables


def read_log_files(spark: SparkSession, base: str) -> DataFrame:
    """Every export row with typed KST times; all file versions kept."""
    typed, _ = FL.read_log_rows(Tables(spark, base).file_log_rows)
    return typed


def file_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The reject output of reading exports: rows whose date is unreadable."""
    _, rejects = FL.read_log_rows(Tables(spark, base).file_log_rows)
    return rejects


def assign_ids_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the latest version of each export from each row's date and position."""
    typed, _ = FL.read_log_rows(FL.latest_versions(Tables(spark, base).file_log_rows))
    return FL.position_ids(typed.where("date_ok")).select("file_name", "row_idx", "conv_id")


def dedup_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Export rows whose id is neither stored nor taken by an earlier row."""
    t = Tables(spark, base)
    typed, _ = FL.read_log_rows(FL.latest_versions(t.file_log_rows))
    return FL.dedup_by_key(FL.file_messages(typed), t.conv_log).select("conv_id", "file_name", "row_idx")
