"""Repair jobs: backfills, id policies, purges, snapshots, exports and the cleanup.

The table-level jobs read the folder's log in place and keep the days that they change in the
work folder; ``cleanup`` and ``purge`` take a ``LogStore`` and only write when
asked (``execute=True``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators import audit as A
from convoflow.operators import maintenance as MT
from convoflow.operators import pairs
from convoflow.plans.store import LogStore, extended_store, materialise
from convoflow.schemas import TABLES
from convoflow.session import fresh_dir
from convoflow.sources import snapshot as SN
from convoflow.sources.tables import Tables

DEFAULT_PURGE_DAY = "20251001"


def backfill_hash_skip(spark: SparkSession, base: str) -> DataFrame:
    """Missing fingerprints filled only where the value is not taken."""
    return MT.backfill_hash_skip(Tables(spark, base).conv_log)


def backfill_hash_salt(spark: SparkSession, base: str) -> DataFrame:
    """Missing fingerprints filled; collisions get an id-salted value."""
    return MT.backfill_hash_salt(Tables(spark, base).conv_log)


def backfill_hash_all(spark: SparkSession, base: str) -> DataFrame:
    """Missing fingerprints filled with their recomputed values, repeats allowed."""
    return MT.backfill_hash_all(Tables(spark, base).conv_log)


def drop_ids(store: LogStore, policy: str = "long", execute: bool = False) -> int:
    """Count (and with ``execute`` delete) rows with malformed ids; only affected days are rewritten."""
    log = store.read("conv_log")
    bad = log.where(C.malformed("conv_id", policy))
    affected = materialise(store.spark, bad.select("day").distinct(), "malformed-days")
    n = bad.count()
    if execute and n:
        store.rewrite_days(MT.drop_malformed_ids(log.join(affected, "day", "left_semi"), policy), affected)
    return n


def drop_malformed_ids(spark: SparkSession, base: str, policy: str = "long") -> DataFrame:
    """The log without the ids that a policy calls malformed."""
    store = extended_store(spark, base, ["conv_log"])
    drop_ids(store, policy, execute=True)
    return store.read("conv_log")


@dataclass
class PurgeReport:
    deleted: int
    first_deleted: list[str]
    rows_left: int


def purge(store: LogStore, day: str, execute: bool = False) -> PurgeReport:
    """Delete every message from ``day`` on (id order) and the labels of deleted ids.

    Preview mode (the default) only reports the count and first five ids.
    """
    log = store.read("conv_log")
    gone = MT.purged_ids(log, day)
    deleted = gone.count()
    first = [r["conv_id"] for r in gone.orderBy("conv_id").limit(5).collect()]
    if execute and deleted:
        affected = log.where(F.col("conv_id") >= F.lit(MT.purge_cutoff(day))).select("day").distinct()
        affected = materialise(store.spark, affected, "purge-days")
        days = [r["day"] for r in affected.collect()]
        labels = {name: (MT.purge_labels(store.read(name), log, day), None) for name in ("stock_labels", "click_flags")}
        store.switch({"conv_log": (MT.purge_from(log.where(F.col("day").isin(days)), day), days), **labels})
    return PurgeReport(deleted, first, store.read("conv_log").count())


def purge_from(spark: SparkSession, base: str, day: str = DEFAULT_PURGE_DAY) -> DataFrame:
    """The log left after purging ``day`` onward."""
    store = extended_store(spark, base)
    purge(store, day, execute=True)
    return store.read("conv_log")


def backup(store_or_tables, names=("conv_log", "stock_labels", "click_flags"), folder: str | None = None, spark=None):
    """Snapshot tables as lossless CSV under one timestamped folder; returns {name: path}."""
    spark = spark or store_or_tables.spark
    root = SN.snapshot_folder(folder or fresh_dir(spark, "backup"), "backup")
    out = {}
    for name in names:
        df = store_or_tables.read(name) if isinstance(store_or_tables, LogStore) else getattr(store_or_tables, name)
        out[name] = SN.write_snapshot(df, f"{root}/{name}")
    return out


def backup_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot the log tables to CSV and read the log back from its snapshot."""
    paths = backup(Tables(spark, base), spark=spark)
    return SN.read_snapshot(spark, paths["conv_log"], TABLES["conv_log"])


@dataclass
class CleanupReport:
    backup: dict
    removed: int
    filled: int
    stats: DataFrame


def cleanup(store: LogStore, policy: str = "long", execute: bool = False) -> tuple[DataFrame, CleanupReport]:
    """Back up, delete malformed ids, fill free fingerprints, report statistics.

    Dry run by default: the repaired table is computed and reported but not
    written. With ``execute`` only the affected day partitions are rewritten.
    """
    spark = store.spark
    paths = backup(store, names=("conv_log",))
    log = store.read("conv_log")
    repaired = materialise(spark, MT.cleanup(log, policy), "repaired")
    removed = log.count() - repaired.count()
    filled = repaired.where(F.col("hash_value").isNotNull()).count() - log.where(F.col("hash_value").isNotNull()).count()
    stats = materialise(spark, MT.cleanup_report(repaired), "cleanup-stats")
    if execute:
        changes = MT.cleanup_changes(log, policy).where(F.col("action") != "skip")
        affected = materialise(spark, log.join(changes, "conv_id", "left_semi").select("day").distinct(), "cleanup-days")
        store.rewrite_days(repaired.join(affected, "day", "left_semi"), affected)
    return repaired, CleanupReport(paths, removed, filled, stats)


def cleanup_samples(spark: SparkSession, base: str, policy: str = "long") -> DataFrame:
    """Rows to look at before a cleanup: the first without a fingerprint and the first with a malformed id."""
    nulls, bad = A.cleanup_samples(Tables(spark, base).conv_log, policy)
    return nulls.select(F.lit("null_hash").alias("reason"), *nulls.columns).unionByName(bad.select(F.lit("malformed_id").alias("reason"), *bad.columns))


def cleanup_changes(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the cleanup, row by row; the log stays as it is."""
    return MT.cleanup_changes(Tables(spark, base).conv_log)


def stale_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label and flag rows whose id is not in the log; a reused id would inherit them."""
    t = Tables(spark, base)
    ids = [getattr(t, name).select(F.lit(name).alias("source"), "conv_id") for name in ("stock_labels", "click_flags")]
    stale = ids[0].unionByName(ids[1]).join(t.conv_log.select("conv_id"), "conv_id", "left_anti")
    return stale.groupBy("source", "conv_id").agg(F.count(F.lit(1)).alias("rows"))


STALE_LABELS_SQL = """
SELECT source, conv_id, count(*) AS rows FROM (
  SELECT 'stock_labels' AS source, conv_id FROM stock_labels
  UNION ALL SELECT 'click_flags', conv_id FROM click_flags)
WHERE conv_id NOT IN (SELECT conv_id FROM conv_log)
GROUP BY ALL
"""


def cleanup_log(spark: SparkSession, base: str) -> DataFrame:
    """Repair the folder's log and return the repaired table."""
    store = extended_store(spark, base, ["conv_log"])
    cleanup(store, execute=True)
    return store.read("conv_log")


def export_report(spark: SparkSession, base: str, day: str | None = None, limit: int = 0, folder: str | None = None) -> DataFrame:
    """Export rows, counts, pairs and unlinked answers of an extract; returns the dataset index.

    The extract is materialised once and the four datasets are computed from
    it; an empty dataset is not written.
    """
    extract = materialise(spark, A.ordered_extract(Tables(spark, base).conv_log, day, limit), "extract")
    root = folder or fresh_dir(spark, "export")
    datasets = {
        "rows": extract,
        "counts": A.qa_link_stats(extract),
        "pairs": pairs.pair_by_hash(extract.drop("rank")),
        "unlinked": A.unlinked_answers(extract.drop("rank")),
    }
    written = []
    for name, df in datasets.items():
        if df.isEmpty():
            continue
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        n = spark.read.parquet(path).count()
        written.append((name, path, n))
    return spark.createDataFrame(written, "dataset string, path string, rows long")
