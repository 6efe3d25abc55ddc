"""URL filters with dated lists: each capture is judged by the entries active when it was fetched.

A list changes over time: an entry blocks or allows a host, with its subdomains, or a host
with a path prefix, from a date on, until the next entry for the same target. Entries become
validity intervals, and each capture is joined with the intervals of its own few targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-case host without user, port and final dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#\s]*?)\.?(?=[:/?#\s]|$)", 1))


def targets(url: Column) -> Column:
    """Everything that an entry could name to match ``url``: its host, parent domains and path prefixes.

    A path prefix ends before a slash, so ``a.org/x`` matches ``a.org/x`` and ``a.org/x/y``.
    """
    name = host(url)
    labels = F.split(name, r"\.")
    parents = F.when(name.rlike(r"^([0-9.]+|\[.*)$"), F.array(name)).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    )
    path = F.split(F.regexp_extract(url, r"//[^/?#]*/+([^?#\s]*)", 1), "/+")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(path)), lambda k: F.concat(name, F.lit("/"), F.array_join(F.slice(path, F.lit(1), k), "/")))
    return F.when(name == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(parents, F.filter(prefixes, lambda p: ~p.endswith("/")))))


def intervals(entries: DataFrame) -> DataFrame:
    """target, action, valid_from and valid_to (exclusive; null while it holds) of a dated list.

    ``entries`` has target, action (``block``, ``allow`` or ``remove``) and listed_at. An entry
    holds until the next one for its target; of several at one time ``block`` wins, then
    ``allow``. Entries without a target or date are ignored.
    """
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    target = F.regexp_replace(F.lower(F.trim("target")), "[./]+$", "")
    clean = entries.where("target is not null and listed_at is not null").groupBy(target.alias("target"), "listed_at").agg(F.max(rank).alias("rank"))
    until = F.lead("listed_at").over(Window.partitionBy("target").orderBy("listed_at"))
    held = clean.select("target", "rank", F.col("listed_at").alias("valid_from"), until.alias("valid_to")).where("rank > 0 and target != ''")
    return held.select("target", F.when(F.col("rank") == 2, "block").otherwise("allow").alias("action"), "valid_from", "valid_to")


def judged(captures: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Every capture with the entry that decides about it: blocked, matched_target, listed_at.

    ``captures`` has a unique ``key``, url and fetched_at. Of the matching entries active at
    fetched_at the longest target decides. Captures without a host, a fetch time or a matching
    entry are not blocked. Other columns are ignored.
    """
    held = intervals(entries)
    asked = captures.select(key, "fetched_at", F.explode(targets(F.col("url"))).alias("target"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    match = F.struct(F.length("target").alias("length"), "target", "action", "valid_from")
    found = asked.join(held, "target").where(active).groupBy(key).agg(F.max(match).alias("match"))
    return captures.select(key, "url", "fetched_at").join(found, key, "left").select(
        key, "url", "fetched_at", F.coalesce(F.col("match.action") == "block", F.lit(False)).alias("blocked"),
        F.col("match.target").alias("matched_target"), F.col("match.valid_from").alias("listed_at"),
    )
