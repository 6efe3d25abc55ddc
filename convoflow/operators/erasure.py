"""Which rows belong to given users, in the log, its derived tables and the feed's answers."""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.sources.feed import parse_feed

_SPACE = re.compile(r"[ \t\r\n]*")


def busiest_user(conv_log: DataFrame) -> list[str]:
    """The known user with most messages (of several the smallest id); none if the log has no known user."""
    users = conv_log.groupBy(C.trimmed("user_id").alias("user")).agg(F.count(F.lit(1)).alias("n"))
    users = users.where((F.col("user") != C.UNKNOWN_USER) & (F.col("user") != ""))
    return [r["user"] for r in users.orderBy(F.desc("n"), "user").limit(1).collect()]


def is_user(column: str, users: list[str]) -> Column:
    """Whether a user id is one of ``users``, white space at its ends aside."""
    return F.coalesce(C.trimmed(column).isin(users), F.lit(False))


def names_user(text: str, users: list[str]) -> Column:
    """Whether a text contains one of the ids anywhere."""
    return reduce(Column.__or__, [F.coalesce(F.col(text).contains(u), F.lit(False)) for u in users], F.lit(False))


def with_feed_owner(feed: DataFrame, users: list[str]) -> DataFrame:
    """Landed records with ``gone``: the record is one of the users', or can't be read and contains an id."""
    broken = ~C.one_json_value("raw")
    gone = (F.col("json_ok") & is_user("_owner", users)) | (broken & names_user("raw", users))
    parsed = parse_feed(feed).withColumnRenamed("user_id", "_owner")
    return parsed.select(*feed.columns, gone.alias("gone"))


def cut_records(body: str, users: set[str]) -> str:
    """A feed answer without the users' records; the text of the other records stays as it is.

    Text that can't be read as records (an error page, the end of an answer that was cut off) is
    removed if it contains one of the ids, so the answer stays a failed one.
    """
    at = _SPACE.match(body).end()
    if not body.startswith("[", at):
        return "" if any(u in body for u in users) else body
    at += 1
    head, kept, dropped, open_end, reader = body[:at], [], False, False, json.JSONDecoder()
    while True:
        try:
            record, end = reader.raw_decode(body, _SPACE.match(body, at).end())
        except (ValueError, RecursionError):
            open_end = True
            break
        if isinstance(record, dict) and str(record.get("user_id")).strip() in users:
            dropped = True
        else:
            kept.append(body[at:end])
        at = _SPACE.match(body, end).end()
        if not body.startswith(",", at):
            break
        at += 1
    rest = body[at:]
    if any(u in rest for u in users):
        rest, dropped = "", True
    return head + ",".join(kept) + ("," if kept and open_end else "") + rest if dropped else body


def without_records(responses: DataFrame, users: list[str]) -> DataFrame:
    """The feed's answers without the users' records, and ``cut``: whether an answer changed.

    Only answers that contain an id, plain or possibly in escaped form, are read in Python. They
    can be long, so they are passed in small groups of rows instead of large column batches.
    """
    wanted = set(users)

    @F.udf("string", useArrow=False)
    def cut(body: str | None) -> str | None:
        return None if body is None else cut_records(body, wanted)

    suspects = F.when(names_user("body", users) | F.col("body").contains("\\u"), F.col("body"))
    new = responses.withColumn("_new", F.coalesce(cut(suspects), F.col("body")))
    changed = ~F.col("_new").eqNullSafe(F.col("body"))
    return new.withColumn("cut", changed).withColumn("body", F.col("_new")).select(*responses.columns, "cut")
