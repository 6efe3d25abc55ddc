"""The writable message log: Parquet tables in one folder.

A table is a list of folders with Parquet files. ``conv_log`` is partitioned by business ``day`` in each
of them, so a day filter prunes partitions. Appends go to the newest folder. A repair writes the
new contents of the days it touches to a new folder; then one small file in ``commits`` says for all
tables which folders count, and which of their days are replaced. Readers see the tables before
that file or after it, never something in between. The label tables (``stock_labels``,
``click_flags``) are replaced as a whole.

Appends use Spark's file commit protocol, so a failed task or a lost executor
leaves no partial files. Every batch is materialised (written to the work
folder) before it is appended: a lazy plan that re-read the log after the
append would see its own output.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow import files
from convoflow.schemas import CLICK_FLAGS, CONV_LOG, STOCK_LABELS, TABLES
from convoflow.session import ensure_utc, fresh_dir
from convoflow.sources.tables import read_table

PARTITIONED = {"conv_log": "day"}
STORE_TABLES = ("conv_log", "stock_labels", "click_flags")
SCHEMAS = {"conv_log": CONV_LOG, "stock_labels": STOCK_LABELS, "click_flags": CLICK_FLAGS}


class LogStore:
    """Tables of one log folder: read, append and rewrite days."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        """``given`` tables are read where they are; the store's folder keeps only what differs from them."""
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self.given = dict(given or {})
        self.made: set[str] = set()  # table folders that this object wrote itself

    def _committed(self) -> dict[str, list[dict]]:
        """The newest commit: per table its folders (none for a given table) and their replaced days."""
        names = [n for n in files.names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        return json.loads(files.read_text(self.spark, f"{self.root}/commits/{names[-1]}")) if names else {}

    def _folders(self, name: str) -> list[dict]:
        given = [{"folder": None, "without": []}] if name in self.given else []
        return self._committed().get(name) or [*given, {"folder": name, "without": []}]

    def path(self, name: str) -> str:
        """The folder that rows are appended to."""
        return f"{self.root}/{self._folders(name)[-1]['folder']}"

    def read(self, name: str) -> DataFrame:
        """A table with its declared schema (the partition column is typed by it)."""
        parts = []
        for part in self._folders(name):
            rows = self.given[name] if part["folder"] is None else self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{part['folder']}")
            replaced = F.col(PARTITIONED[name]).isin(part["without"]) if part["without"] else F.lit(False)
            parts.append(rows.where(~F.coalesce(replaced, F.lit(False))) if part["without"] else rows)
        return reduce(DataFrame.unionByName, parts)

    def added(self, name: str) -> DataFrame:
        """The rows that the store holds beside a given table, such as those appended to it."""
        own = LogStore(self.spark, self.root)
        return own.read(name)

    def _writer(self, df: DataFrame, name: str, mode: str, bulk: bool = False):
        df = df.select(*[f.name for f in TABLES[name].fields])
        if bulk and name in PARTITIONED:
            # range partitioning on (day, id): each task writes few day folders, and a hot day
            # is split over several tasks instead of one
            df = df.repartitionByRange(PARTITIONED[name], "conv_id")
        w = df.write.mode(mode)
        if name in PARTITIONED:
            w = w.partitionBy(PARTITIONED[name])
        return w

    def has(self, name: str) -> bool:
        """Whether table ``name`` exists in the store."""
        try:
            self.read(name).schema
            return True
        except AnalysisException:
            return False

    def create(self, name: str, df: DataFrame) -> None:
        """Write a table that must not exist yet."""
        self._writer(df, name, "errorifexists", bulk=True).parquet(self.path(name))
        self.made.add(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows (already materialised by the caller).

        The days of new messages are listed in ``pending_days`` first, so a stop
        after the append still leaves them to be labelled.
        """
        if name == "conv_log" and self.has("pending_days"):
            self.append("pending_days", df.select("day").distinct())
        self._writer(df, name, "append").parquet(self.path(name))

    def switch(self, changes: dict[str, tuple[DataFrame, list[str] | None]]) -> list[str]:
        """Change several tables in one step.

        Each table gets new rows and the days that these replace: none to add the rows, or None to
        replace the whole table. ``rows`` must hold the complete new contents of those days; a day
        without rows is gone. A stop before the end leaves all tables as they were. Replaced day
        folders that this object made itself are deleted, so earlier reads of them end here. Returned
        are the other folders with replaced rows: nothing reads them any more, but they stay on disk.
        """
        committed, replaced, left = self._committed(), [], []
        for name, (rows, days) in changes.items():
            folder = f"{name}-{uuid.uuid4().hex}"
            self._writer(rows, name, "errorifexists", bulk=True).parquet(f"{self.root}/{folder}")
            kept = [] if days is None else self._folders(name)
            if days is None:
                left += [f"{self.root}/{part['folder']}" for part in self._folders(name) if part["folder"]]
            for part in kept:
                unread = [f"{self.root}/{part['folder']}/{PARTITIONED[name]}={d}" for d in days if part["folder"] and d not in part["without"]]
                (replaced if part["folder"] in self.made else left).extend(unread)
                part["without"] = sorted({*part["without"], *days})
            committed[name] = [*kept, {"folder": folder, "without": []}]
            self.made.add(folder)
        last = [int(n.split(".")[0]) for n in files.names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        files.put_text(self.spark, f"{self.root}/commits/{max(last, default=-1) + 1:08d}.json", json.dumps(committed, indent=1))
        for folder in replaced:
            files.remove_folder(self.spark, folder)
        return left

    def rewrite_days(self, repaired: DataFrame, days: DataFrame) -> None:
        """Replace the ``conv_log`` rows of ``days`` (a bounded number of calendar days) by ``repaired``."""
        self.switch({"conv_log": (repaired, [r["day"] for r in days.select("day").distinct().collect()])})

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace an unpartitioned table with ``rows``."""
        self.switch({name: (rows, None)})

    def list_pending_days(self) -> None:
        """Start the ``pending_days`` table with the days that hold unlabelled questions."""
        from convoflow.operators.labels import pending

        todo = pending(self.read("conv_log"), self.read("stock_labels"), self.read("click_flags"))
        self.create("pending_days", todo.select("day").distinct())


def extended_store(spark: SparkSession, tables_dir: str, names=STORE_TABLES) -> LogStore:
    """A store over the given tables, for jobs that only add rows: nothing is copied."""
    given = {name: read_table(spark, tables_dir, name) for name in names}
    store = LogStore(spark, fresh_dir(spark, "store"), given)
    for name in names:
        store.create(name, spark.createDataFrame([], TABLES[name]))
    return store


def seed_store(spark: SparkSession, tables_dir: str, names=STORE_TABLES, root: str | None = None) -> LogStore:
    """A new store in the work folder holding copies of the given tables."""
    root = root or fresh_dir(spark, "store")
    store = LogStore(spark, root)
    for name in names:
        store.create(name, read_table(spark, tables_dir, name))
    if all(n in names for n in STORE_TABLES):
        store.list_pending_days()
    return store


def materialise(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the work folder and read it back.

    This cuts lineage: later reads see exactly these rows, whatever happens
    to the tables the plan was built from.
    """
    path = fresh_dir(spark, label) + "/rows"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = ["LogStore", "extended_store", "seed_store", "materialise"]
