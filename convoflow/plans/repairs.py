"""Repairs that change several tables of the log in one step.

Each job takes a ``LogStore`` and by default only reports what it would do; with ``execute`` it
writes. A stop at any point leaves the log as it was or as it will be, and a second run changes
nothing. The ``(spark, folder)`` versions read the folder's tables in place and keep what
differs in the work folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.functions import patterns as P
from convoflow.operators import erasure as E
from convoflow.operators import ingest as I
from convoflow.operators import maintenance as MT
from convoflow.operators import repairs as R
from convoflow.operators.sequence import sized
from convoflow.plans.maintenance import backup, cleanup
from convoflow.plans.store import STORE_TABLES, LogStore, extended_store, materialise
from convoflow.schemas import CONV_LOG_COLUMNS, TABLES
from convoflow.sources.snapshot import read_named
from convoflow.sources.feed import split_checked
from convoflow.sources.tables import Tables

DEFAULT_RELOAD_DAY = "20250917"
LABEL_TABLES = ("stock_labels", "click_flags")
# Tables that hold message ids, with the column that holds them.
ID_COLUMNS = {"conv_log": "conv_id", "stock_labels": "conv_id", "click_flags": "conv_id", "model_scores": "conv_id", "text_vectors": "ref_id"}
# Columns that every snapshot of the log must have; later ones may be missing.
OLDEST_COLUMNS = CONV_LOG_COLUMNS[:6]


def _days(rows: DataFrame) -> list[str]:
    """The calendar days of ``rows``."""
    return [r["day"] for r in rows.select("day").distinct().collect()]


@dataclass
class Reload:
    """Counts of a reload, the first ids it deletes, and (once written) the deleted messages that aren't served any more."""

    deleted: int
    first_deleted: list = field(default_factory=list)
    reloaded: int = 0
    left: int = 0
    unserved: DataFrame | None = None


def reload(store: LogStore, feed: DataFrame, day: str = DEFAULT_RELOAD_DAY, execute: bool = False) -> Reload:
    """Replace all messages from ``day`` on (by id) with those that the feed serves for these days.

    The reloaded messages are numbered per day from 1. Labels and flags from that id on are deleted
    too, also those of unknown ids, so that a reused id inherits nothing. By default only the
    number and the first five of the rows to delete are reported.
    """
    spark, log = store.spark, store.read("conv_log")
    gone = F.coalesce(F.col("conv_id") >= F.lit(MT.purge_cutoff(day)), F.lit(False))
    deleted = log.where(gone)
    report = Reload(deleted.count(), deleted.orderBy("conv_id").limit(5).collect())
    if not execute:
        return report
    valid, _ = split_checked(materialise(spark, I.placed_records(feed), "feed-checked"))
    valid = valid.where(F.col("day") >= F.lit(day))
    kept = log.where(~gone)
    new = materialise(spark, I.as_log_rows(I.new_messages(valid, kept)), "reloaded")
    served = I.messages(valid).select(R.message_key("user", "content", "instant").alias("key")).distinct()
    unserved = deleted.withColumn("key", R.message_key()).join(served, "key", "left_anti").select(*log.columns)
    report.unserved = materialise(spark, unserved, "unserved")
    days = _days(deleted.select("day").union(new.select("day")))
    rest = kept.where(F.col("day").isin(days)) if days else kept.limit(0)
    labels = {name: (store.read(name).where(~gone), None) for name in LABEL_TABLES}
    store.switch({"conv_log": (rest.unionByName(new), days), **labels})
    report.reloaded, report.left = new.count(), store.read("conv_log").count()
    return report


@dataclass
class Merge:
    groups: int
    deleted: int
    references: int
    backup: dict


def merge(store: LogStore, execute: bool = False) -> Merge:
    """Keep one row of every message stored more than once; references, labels and flags follow it.

    Before any change the three tables are backed up.
    """
    log = store.read("conv_log")
    deleted = materialise(store.spark, R.copies(log), "copies")
    kept = log.join(sized(deleted.select("conv_id")), "conv_id", "left_anti")
    moved = materialise(store.spark, R.moved_references(kept, deleted), "moved-references")
    changed = kept.join(sized(moved), "hash_ref", "left_semi").select("day")
    counts = deleted.agg(F.count_distinct("kept_id"), F.count(F.lit(1))).first()
    report = Merge(*counts, changed.count(), {})
    if execute and report.deleted:
        report.backup = backup(store, STORE_TABLES)
        days = _days(deleted.select("day").union(changed))
        rows = R.with_references(kept.where(F.col("day").isin(days)).select(*log.columns), moved)
        labels = {name: (R.inherited(store.read(name), deleted), None) for name in LABEL_TABLES}
        store.switch({"conv_log": (rows, days), **labels})
    return report


def relink(store: LogStore, execute: bool = False) -> DataFrame:
    """Give answers without a stored question the reference back where it is clear; returns all such answers."""
    log = store.read("conv_log")
    found = materialise(store.spark, R.relinked_answers(log), "relinked")
    linked = found.where("linked")
    if execute and (days := _days(linked)):
        new = linked.select("conv_id", F.col("hash_ref").alias("new_ref"))
        rows = log.where(F.col("day").isin(days)).join(sized(new), "conv_id", "left")
        rows = rows.withColumn("hash_ref", F.coalesce("new_ref", "hash_ref")).select(*log.columns)
        store.switch({"conv_log": (rows, days)})
    return found.drop("day")


@dataclass
class Restored:
    restored: int
    skipped: int


def restore(store: LogStore, snapshots: list[str], labels: dict[str, list[str]] | None = None) -> Restored:
    """Bring back the messages of text snapshots whose ids are not in the log, with their labels and flags.

    Columns are matched by name; those that an old snapshot lacks are null, but for ``day``, which
    follows from the date. A snapshot without one of the six oldest columns is refused before
    anything changes. An id in several snapshots comes from the last of them. ``labels`` names
    the snapshots of the label tables.
    """
    spark, parts = store.spark, []
    for number, path in enumerate(snapshots):
        rows = read_named(spark, path, TABLES["conv_log"], OLDEST_COLUMNS)
        parts.append(rows.withColumn("day", F.coalesce("day", C.day_key("date"))).withColumn("_from", F.lit(number)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = materialise(spark, found, "snapshot-rows")
    last = found.groupBy("conv_id").agg(F.max("_from").alias("_from"))
    stored = store.read("conv_log").select("conv_id")
    new = found.join(last, ["conv_id", "_from"], "left_semi").dropDuplicates(["conv_id"]).join(stored, "conv_id", "left_anti")
    new = materialise(spark, new.select(*CONV_LOG_COLUMNS), "restored")
    changes = {"conv_log": (new, [])}
    for name, paths in (labels or {}).items():
        for path in paths:
            rows = read_named(spark, path, TABLES[name], ["conv_id"])
            known = store.read(name).select("conv_id").distinct()
            rows = rows.join(new.select("conv_id"), "conv_id", "left_semi").join(known, "conv_id", "left_anti")
            changes[name] = (changes[name][0].unionByName(rows) if name in changes else rows, [])
    restored = new.count()
    if restored:
        store.switch(changes)
    return Restored(restored, last.count() - restored)


def _of_messages(name: str):
    """Which rows of a table belong to messages: vectors of help passages don't."""
    return F.coalesce(F.col("kind") == "question", F.lit(False)) if name == "text_vectors" else F.lit(True)


@dataclass
class Renumbered:
    """The old and new ids, and (once written) the backup made before."""

    ids: DataFrame
    backup: dict


def renumber(store: LogStore, execute: bool = False) -> Renumbered:
    """Give messages with irregular ids regular ones, in all tables that hold message ids.

    By default the new ids are only reported. With ``execute`` the five tables are backed up, then
    changed in one step.
    """
    log = store.read("conv_log")
    used = None
    for name, column in ID_COLUMNS.items():
        ids = store.read(name).where(_of_messages(name) & F.col(column).rlike(P.RE_ID)).select(F.col(column).alias("id"))
        used = ids if used is None else used.unionByName(ids)
    ids = materialise(store.spark, R.new_ids(log, used), "new-ids")
    report = Renumbered(ids.select("old_id", "new_id"), {})
    days = _days(ids.select("day").union(ids.select("old_day")))
    if execute and days:
        report.backup = backup(store, tuple(ID_COLUMNS))
        changes = {"conv_log": (R.renamed(log.where(F.col("day").isin(days)), "conv_id", ids), days)}
        for name in list(ID_COLUMNS)[1:]:
            rows, column = store.read(name), ID_COLUMNS[name]
            old = rows.where(_of_messages(name)).join(sized(ids.select(F.col("old_id").alias(column))), column, "left_semi")
            if not old.isEmpty():
                changes[name] = (R.renamed(rows, column, ids, _of_messages(name)), None)
        if store.has("pending_days"):  # unlabelled questions may arrive in a day that is not listed
            store.append("pending_days", ids.select("day").distinct())
        store.switch(changes)
    return report


@dataclass
class Forgotten:
    """Deleted and kept rows per table, and folders that still hold deleted rows.

    Nothing reads these folders any more. Whoever owns them must delete them, and older backups,
    to complete the erasure.
    """

    counts: DataFrame
    left_on_disk: list[str] = field(default_factory=list)


def forget(store: LogStore, users: list[str] | None = None, execute: bool = False) -> Forgotten:
    """Erase all that ``users`` left behind; by default only count it.

    Without ``users``, the known user with most messages is taken. Only tables with deleted rows are
    written again, of the log only the days concerned. Answers of the feed lose the users' records, so
    no reload brings them back.
    """
    spark, log = store.spark, store.read("conv_log")
    users = E.busiest_user(log) if users is None else [u.strip() for u in users]
    if "" in users:
        raise ValueError("a user id is blank")
    own = materialise(spark, log.where(E.is_user("user_id", users)).select("conv_id", "day"), "forgotten")
    ids = sized(own.select(F.col("conv_id").alias("own_id")).distinct())
    rows = {
        "conv_log": log.withColumn("gone", E.is_user("user_id", users)),
        "file_log_rows": store.read("file_log_rows").withColumn("gone", E.is_user("user_id", users)),
        "feed_records": E.with_feed_owner(store.read("feed_records"), users),
    }
    for name, column in list(ID_COLUMNS.items())[1:]:
        table = store.read(name)
        gone = F.col("own_id").isNotNull() & _of_messages(name)
        if "user_id" in table.columns:
            gone = gone | E.is_user("user_id", users)
        rows[name] = table.join(ids, table[column] == ids["own_id"], "left").select(*table.columns, gone.alias("gone"))
    counts = None
    for name, flagged in rows.items():
        one = flagged.agg(F.count_if("gone").alias("deleted"), F.count_if(~F.col("gone")).alias("kept")).select(F.lit(name).alias("table_name"), "deleted", "kept")
        counts = one if counts is None else counts.unionByName(one)
    report = Forgotten(materialise(spark, counts, "forgotten-counts"))
    if execute:
        changes = {}
        for name in [r["table_name"] for r in report.counts.where("deleted > 0").collect()]:
            days = _days(own) if name == "conv_log" else None
            kept = rows[name].where("NOT gone").drop("gone")
            changes[name] = (kept.where(F.col("day").isin(days)) if days else kept, days)
        answers = E.without_records(store.read("feed_responses"), users)
        if not answers.where("cut").isEmpty():
            changes["feed_responses"] = (answers.drop("cut"), None)
        if changes:
            report.left_on_disk = store.switch(changes)
    return report


# ---------------------------------------------------------------- jobs
def reload_from(spark: SparkSession, base: str, day: str = DEFAULT_RELOAD_DAY) -> DataFrame:
    """The log after its messages from ``day`` on were replaced by what the feed serves."""
    store = extended_store(spark, base)
    reload(store, Tables(spark, base).feed_records, day, execute=True)
    return store.read("conv_log")


def merge_copies(spark: SparkSession, base: str) -> DataFrame:
    """The log with one row per message."""
    store = extended_store(spark, base)
    merge(store, execute=True)
    return store.read("conv_log")


def relink_answers(spark: SparkSession, base: str) -> DataFrame:
    """Answers without a stored question, and the references found for them, after the log's cleanup."""
    store = extended_store(spark, base, ["conv_log"])
    cleanup(store, execute=True)
    return relink(store, execute=True)


def repair_ids(spark: SparkSession, base: str) -> DataFrame:
    """Old and new id of every message that had an irregular id, after all tables were changed."""
    return renumber(extended_store(spark, base, list(ID_COLUMNS)), execute=True).ids


def forget_users(spark: SparkSession, base: str, users: list[str] | None = None) -> DataFrame:
    """Rows deleted and kept per table after everything that ``users`` left behind was erased."""
    store = extended_store(spark, base, [*ID_COLUMNS, "feed_records", "file_log_rows", "feed_responses"])
    return forget(store, users, execute=True).counts


def reconcile_log(spark: SparkSession, base: str) -> DataFrame:
    """Days on which the log and the feed differ, and how; nothing is changed."""
    t = Tables(spark, base)
    messages, _ = I.feed_messages(t.feed_records, lambda df: materialise(spark, df, "feed-checked"))
    return R.reconciled(messages, t.conv_log)
