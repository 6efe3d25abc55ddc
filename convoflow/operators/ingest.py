"""Feed ingest: split records into messages, fingerprint, number, deduplicate.

Arrival order is data: ids and the surviving copy of a duplicate depend on it.
Feed rows carry it as (fetch_id, pos), and a record's question precedes its
answer (``qa_ord`` 0 then 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators.sequence import BROADCAST_ROWS, first_per_key, ordered_sequence, sized
from convoflow.schemas import FEED_FIELDS
from convoflow.sources.feed import DEFAULT_TENANTS, checked, distinct_records, parse_feed, split_checked

ARRIVAL = ["fetch_id", "pos", "qa_ord"]
MESSAGE_COLUMNS = ["conv_id", "date", "qa", "content", "user_id", "tenant_id", "hash_value", "hash_ref", "day"]


def union_feeds(feed: DataFrame, tenants: list[str] | None = None) -> DataFrame:
    """Records of the requested tenants with ``src_ord``: rank by window start,
    tenant position in ``tenants``, fetch_id and pos (no gaps, no repeats)."""
    tenants = list(tenants or DEFAULT_TENANTS)
    recs = distinct_records(feed).where(F.col("tenant").isin(tenants))
    tenant_idx = F.array_position(F.array(*[F.lit(t) for t in tenants]), F.col("tenant"))
    recs = recs.withColumn("_tenant_idx", tenant_idx)
    out = ordered_sequence(recs, [], ["from_utc", "_tenant_idx", "fetch_id"], ["pos"], "src_ord")
    return out.drop("_tenant_idx")


def messages(valid: DataFrame, *kept: str) -> DataFrame:
    """One question and one answer message per valid record, fingerprinted; ``kept`` columns go along.

    user = UNKNOWN for a null or empty user id; hash = MD5 of user_text_date over
    the raw date text; the answer's hash_ref is its question's hash.
    """
    u = C.normalize_user("user_id")
    q_hash = C.content_hash(u, "Q", "date")
    a_hash = C.content_hash(u, "A", "date")
    pair = F.array(
        F.struct(
            F.lit("Q").alias("qa"),
            F.lit(0).alias("qa_ord"),
            F.col("Q").alias("content"),
            q_hash.alias("hash_value"),
            F.lit(None).cast("string").alias("hash_ref"),
        ),
        F.struct(
            F.lit("A").alias("qa"),
            F.lit(1).alias("qa_ord"),
            F.col("A").alias("content"),
            a_hash.alias("hash_value"),
            q_hash.alias("hash_ref"),
        ),
    )
    return valid.select(
        "fetch_id",
        "pos",
        "tenant",
        u.alias("user"),
        F.col("tenant_id"),
        F.col("date").alias("date_text"),
        F.col("instant"),
        C.day_key("instant").alias("day"),
        *kept,
        F.inline(pair),
    )


def feed_messages(feed: DataFrame, keep=None) -> tuple[DataFrame, DataFrame]:
    """Messages of the valid feed records, and the rejected records.

    ``keep`` (DataFrame -> DataFrame) may persist the parsed records, so a
    plan that reads the messages several times parses the JSON once. The raw text
    is kept of rejected records only.
    """
    raw = F.when(F.col("status") != "ok", F.col("raw")).alias("raw")
    rows = checked(feed).select("fetch_id", "pos", "tenant", raw, "status", "instant", *FEED_FIELDS)
    rows = rows if keep is None else keep(rows)
    valid, rejects = split_checked(rows)
    return messages(valid), rejects


def placed_records(feed: DataFrame) -> DataFrame:
    """Distinct, checked records with their ``day`` and ``place``: the position within their day and fetch.

    The records of a fetch are brought together once, to find copies and to order them. The raw text is kept of rejected
    records only.
    """
    raw = F.when(F.col("status") != "ok", F.col("raw")).alias("raw")
    rows = checked(feed.repartition("fetch_id")).select("fetch_id", "pos", "tenant", raw, "status", "instant", *FEED_FIELDS)
    by_fetch = Window.partitionBy("fetch_id", "day").orderBy("pos")
    day = F.when(F.col("status") == "ok", C.day_key("instant"))  # rejected records take no place
    return rows.withColumn("day", day).withColumn("place", F.row_number().over(by_fetch))


def _bit(place: F.Column) -> F.Column:
    """A 64-bit number with one bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))


def _group() -> F.Column:
    """Number of a record's group: 32 neighbours of a fetch."""
    return F.shiftright("pos", 5)


def fetch_sizes(valid: DataFrame) -> DataFrame:
    """Per day and fetch of placed, valid records: their number, and how many groups of neighbours they take at most."""
    groups = F.max(_group()) - F.min(_group()) + 1
    return valid.groupBy("day", "fetch_id").agg(F.count(F.lit(1)).alias("records"), groups.alias("groups"))


def new_messages(valid: DataFrame, conv_log: DataFrame, high_water: DataFrame | None = None) -> DataFrame:
    """Numbered messages of placed, valid records whose fingerprint is neither stored nor seen earlier in the batch.

    Numbers are as in ``assign_ids``: both messages of every record take one. Which messages are new is found from
    fingerprints and arrival order, and noted as bits: two for each record, those of 32 neighbouring records of a fetch in one row.
    These are few enough to be broadcast, so no text is shuffled.
    """
    fetches = fetch_sizes(valid)
    records, groups = (n or 0 for n in fetches.agg(F.sum("records"), F.sum("groups")).first())
    group, own = _group().alias("_group"), F.col("pos").bitwiseAND(31) * 2
    keys = messages(valid).select("hash_value", *ARRIVAL)
    firsts = keys.groupBy("hash_value").agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    new = not_stored(firsts, conv_log, keys, 2 * records).select("_first.*")
    new = new.groupBy("fetch_id", group).agg(F.bit_or(_bit(own + F.col("qa_ord"))).alias("_new"))
    if groups <= BROADCAST_ROWS:
        new = F.broadcast(new)
    before = Window.partitionBy("day").orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("records").over(before), F.lit(0)) * 2
    if high_water is not None:
        fetches = fetches.join(high_water, "day", "left")
        start = start + F.coalesce(F.col("high_water"), F.lit(0))
    fetches = fetches.select("day", "fetch_id", start.alias("_start"))
    rows = valid.withColumn("_group", group).join(new, ["fetch_id", "_group"]).join(sized(fetches), ["day", "fetch_id"])
    found = messages(rows, "place", "_start", "_new").where(F.col("_new").bitwiseAND(_bit(own + F.col("qa_ord"))) != 0)
    seq = F.col("_start") + 2 * F.col("place") - 1 + F.col("qa_ord")
    return found.withColumn("conv_id", C.make_conv_id("day", seq)).drop("place", "_start", "_new")


def _any(conds: list) -> F.Column:
    """OR of conditions as a balanced tree (shallow plans for long lists)."""
    if len(conds) == 1:
        return conds[0]
    mid = len(conds) // 2
    return _any(conds[:mid]) | _any(conds[mid:])


# Largest number of batch days whose id prefixes are pushed to the scan as literals.
PUSHED_DAYS = 1_000


def day_high_water(days: DataFrame, conv_log: DataFrame) -> DataFrame:
    """Largest stored sequence per day of ``days`` (numeric, well-formed ids only), 0 if none.

    Stored ids are filtered to the batch's days map-side (the day list is
    small and size-checked), then reduced with a partial max. When the batch
    spans at most ``PUSHED_DAYS`` days, their id prefixes are also pushed to
    the Parquet scan, so row groups of other days are skipped by their
    min/max statistics (bulk writes keep ids sorted within a day), and the
    batch is not read again for its days.
    """
    wanted = days.select("day").where(F.col("day").isNotNull()).distinct()
    stored = conv_log.select("conv_id")
    listed = wanted.limit(PUSHED_DAYS + 1).collect()
    small = len(listed) <= PUSHED_DAYS
    if listed and small:
        stored = stored.where(_any([F.col("conv_id").startswith(f"{row['day']}_") for row in listed]))
    if small:
        named = F.array(*[F.lit(row["day"]) for row in listed]).cast("array<string>")
        wanted = days.sparkSession.range(0, 1, numPartitions=1).select(F.explode(named).alias("day"))
    # the collected list bounds the day table, so it is broadcast without counting it again
    day_side = F.broadcast(wanted) if small else sized(wanted)
    stored = (
        stored.where(F.col("conv_id").rlike(r"^[0-9]{8}_[0-9]{5,}$"))
        .select(F.substring("conv_id", 1, 8).alias("day"), C.valid_seq("conv_id").alias("seq"))
        .join(day_side, "day", "left_semi")
        .groupBy("day")
        .agg(F.max("seq").alias("high_water"))
    )
    return wanted.join(stored, "day", "left").select(
        "day", F.coalesce("high_water", F.lit(0)).cast("bigint").alias("high_water")
    )


def assign_ids(msgs: DataFrame, high_water: DataFrame | None = None, zero_based: bool = False) -> DataFrame:
    """Number messages per business day in arrival order, continuing above the
    day's stored high-water mark; every message, duplicates too, takes a number."""
    seq = ordered_sequence(msgs, ["day"], ["fetch_id"], ["pos", "qa_ord"], "_rank")
    if high_water is not None:
        seq = seq.join(high_water, "day", "left")
        start = F.coalesce(F.col("high_water"), F.lit(0))
        seq = seq.withColumn("seq", start + F.col("_rank")).drop("high_water")
    else:
        seq = seq.withColumn("seq", F.col("_rank") - (1 if zero_based else 0))
    return seq.withColumn("conv_id", C.make_conv_id("day", "seq")).drop("_rank")


def first_occurrences(msgs: DataFrame) -> DataFrame:
    """Messages whose fingerprint was not seen earlier in the batch (first wins)."""
    return first_per_key(msgs, "hash_value", ARRIVAL)


def with_near_ids(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose ``conv_id`` begins like one in ``rows`` (the first 8 characters, usually a day).

    The prefixes are pushed to the scan; with more than ``PUSHED_DAYS`` of them everything is read.
    """
    prefixes = rows.where("conv_id IS NOT NULL").select(F.substring("conv_id", 1, 8).alias("prefix")).distinct()
    listed = [row["prefix"] for row in prefixes.limit(PUSHED_DAYS + 1).collect()]
    if len(listed) > PUSHED_DAYS:
        return stored
    return stored.where(_any([F.col("conv_id").startswith(p) for p in sorted(listed)]) if listed else F.lit(False))


# Largest number of messages per row of the bit table that narrows the stored fingerprints: with 8 an eighth at most pass by chance.
MARKED_PER_ROW = 8


def _maybe_in(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose fingerprint may be in ``batch``: all that are, and a few others.

    Every fingerprint of the batch sets one bit in a table of at most ``BROADCAST_ROWS`` rows with 64 bits each.
    """
    mark = F.xxhash64("hash_value")
    place = F.pmod(F.shiftright(mark, 6), F.lit(BROADCAST_ROWS)).alias("_place")
    bit = _bit(mark.bitwiseAND(63))
    marked = batch.where("hash_value IS NOT NULL").groupBy(place).agg(F.bit_or(bit).alias("_bits"))
    near = stored.withColumn("_place", place).join(F.broadcast(marked), "_place")
    return near.where(F.col("_bits").bitwiseAND(bit) != 0).select(*stored.columns)


def not_stored(keys: DataFrame, conv_log: DataFrame, batch: DataFrame | None = None, size: int | None = None) -> DataFrame:
    """Rows of ``keys`` whose fingerprint is not in the stored log.

    A fingerprint counts whatever date it is stored under. The scan reads this one column. Unless the
    ``batch`` that the keys come from (by default the keys themselves) is very large, only those fingerprints of the log are shuffled that
    may be in it, so a batch costs what it holds and not what the log holds. The batch is counted if its ``size`` is not given.
    """
    batch = keys if batch is None else batch
    stored = conv_log.select("hash_value").where(F.col("hash_value").isNotNull())
    size = batch.count() if size is None else size
    if size <= BROADCAST_ROWS * MARKED_PER_ROW:
        stored = _maybe_in(stored, batch)
    return keys.join(stored.distinct(), "hash_value", "left_anti")


def dedup_by_hash(msgs: DataFrame, conv_log: DataFrame) -> DataFrame:
    """First occurrence per fingerprint, and only if the fingerprint is not stored.

    Fingerprints and arrival order decide; the messages themselves are shuffled once, to pick those that remain.
    """
    firsts = msgs.groupBy("hash_value").agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    new = not_stored(firsts, conv_log, msgs).select("hash_value", *[F.col(f"_first.{c}").alias(c) for c in ARRIVAL])
    return msgs.join(new, ["hash_value", *ARRIVAL], "left_semi")


def as_log_rows(msgs: DataFrame) -> DataFrame:
    """Numbered messages in the stored log's column layout."""
    return msgs.select(
        "conv_id",
        F.col("instant").alias("date"),
        "qa",
        "content",
        F.col("user").alias("user_id"),
        "tenant_id",
        "hash_value",
        "hash_ref",
        "day",
    )


def number_and_dedup(feed: DataFrame, conv_log: DataFrame, day_filter=None, keep=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ingest plan: (numbered messages, new messages, rejects).

    Numbers are assigned before deduplication, so a replayed record burns numbers.
    ``day_filter`` restricts the batch to a Column predicate over ``day``.
    """
    msgs, rejects = feed_messages(feed, keep)
    if day_filter is not None:
        msgs = msgs.where(day_filter)
    hw = day_high_water(msgs, conv_log)
    numbered = assign_ids(msgs, hw)
    new = dedup_by_hash(numbered, conv_log)
    return numbered, new, rejects


def ingest_counts(numbered: DataFrame, new: DataFrame, rejects: DataFrame) -> DataFrame:
    """total, new, duplicate, duplicate_pct (half-up, one decimal, 0.0 when empty), rejected.

    The three counts come from one aggregate over a union of indicator rows.
    """
    parts = (
        numbered.select(F.lit(1).alias("t"), F.lit(0).alias("n"), F.lit(0).alias("r"))
        .unionByName(new.select(F.lit(0).alias("t"), F.lit(1).alias("n"), F.lit(0).alias("r")))
        .unionByName(rejects.select(F.lit(0).alias("t"), F.lit(0).alias("n"), F.lit(1).alias("r")))
    )
    agg = parts.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rejected"),
    )
    dup = F.col("total") - F.col("new")
    pct = F.when(
        F.col("total") > 0,
        F.round(
            (dup * F.lit(100)).cast("decimal(38,0)") / F.col("total").cast("decimal(38,0)"), 1
        ).cast("double"),
    ).otherwise(F.lit(0.0))
    return agg.select("total", "new", dup.alias("duplicate"), pct.alias("duplicate_pct"), "rejected")


__all__ = [
    "parse_feed",
    "union_feeds",
    "messages",
    "feed_messages",
    "placed_records",
    "new_messages",
    "day_high_water",
    "assign_ids",
    "first_occurrences",
    "not_stored",
    "dedup_by_hash",
    "as_log_rows",
    "number_and_dedup",
    "ingest_counts",
]
