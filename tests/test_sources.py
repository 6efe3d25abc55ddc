"""Day ranges and token counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from convoflow.functions.core import day_of, days_between
from convoflow.operators.annotate import token_counts


def test_days_and_tokenizer(spark):
    assert [r.day for r in days_between(spark, "20250830", "20250902").collect()] == [
        "20250830", "20250831", "20250901", "20250902"]
    assert day_of(dt.date(2025, 9, 1), -1) == "20250831"
    df = spark.createDataFrame([("a b  c",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(token_counts(F.col("t"), lambda: str.split)).collect()]
    assert got == [3, None, 0]
