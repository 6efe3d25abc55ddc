"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from convoflow.session import work_dir


def staged(df: DataFrame, label: str, **options) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later jobs then read the files instead of computing ``df`` again, also after
    an executor was lost. The folder is new for every call. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
