"""Dense numbering and small-side joins that stay distributed at scale.

``row_number`` over a whole group sorts that group in one task. For numbering
that must be dense per group (ids per business day, ranks per label), rows are
first counted per (group, bucket), where the bucket is a prefix of the sort
order; a running sum over that small count table gives each bucket's offset,
and rows are ranked only within their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A join side with at most this many rows is broadcast after its count is checked.
BROADCAST_ROWS = 2_000_000


def ordered_sequence(
    df: DataFrame,
    group_cols: list[str],
    bucket_cols: list[str],
    order_cols: list,
    name: str = "seq",
) -> DataFrame:
    """Add ``name`` = 1-based position within ``group_cols`` in (bucket_cols, order_cols) order.

    ``bucket_cols`` must be a prefix of the wanted order and bound the size of one
    bucket (a fetch, a hash prefix); ``order_cols`` must make the order total.
    """
    keys = group_cols + bucket_cols
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    spec = spec.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bucket_rows").over(spec), F.lit(0)).alias("_bucket_offset"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        df.join(offsets, keys, "inner")
        .withColumn(name, F.col("_bucket_offset") + F.row_number().over(within))
        .drop("_bucket_offset")
    )


def first_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Rows that come first for their ``key`` in ``order_cols`` order.

    ``order_cols`` must identify a row. A min-aggregate (partially combined
    before the shuffle, so a key held by a third of all rows costs no single
    task) finds the first, and a semi join on (key, order_cols) keeps it; that
    join key is unique, so the hot key is spread again.
    """
    firsts = df.groupBy(key).agg(F.min(F.struct(*order_cols)).alias("_first"))
    firsts = firsts.select(key, *[F.col(f"_first.{c}").alias(c) for c in order_cols])
    return df.join(firsts, [key, *order_cols], "left_semi")


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when its row count is within ``max_rows``; else leave it to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df
