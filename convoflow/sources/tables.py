"""Read stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convoflow.schemas import TABLES
from convoflow.session import ensure_utc


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``base`` with its declared schema.

    Column pruning and filters reach the Parquet scan because the plan stays
    declarative; the schema is passed so that no type is ever inferred.
    """
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).conv_log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = ensure_utc(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
