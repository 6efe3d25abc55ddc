"""Fingerprints, ids, times and short text helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convoflow.functions import patterns as P

KST = "+09:00"
UNKNOWN_USER = "UNKNOWN"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------- fingerprints
def trimmed(text: Column | str) -> Column:
    """Text without white space of any kind at both ends."""
    return F.regexp_replace(F.regexp_replace(_c(text), r"(?U)^\s+", ""), r"(?U)\s+\z", "")


def content_hash(user: Column | str, content: Column | str, date_text: Column | str, *extra) -> Column:
    """Lower-case hex MD5 of UTF-8 ``user_content_date[_extra...]``; a null part is written ``None``."""
    parts = [F.coalesce(_c(p).cast("string"), F.lit("None")) for p in (user, content, date_text, *extra)]
    return F.md5(F.concat_ws("_", *parts))


def one_json_value(text: Column | str) -> Column:
    """Whether a text is exactly one JSON value, with only white space around it.

    The parser ignores what follows a value, so the text is read as the first of two array elements.
    """
    pair = F.from_json(F.concat(F.lit("["), _c(text), F.lit(",1]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def hash8(hash_value: Column | str) -> Column:
    """First 8 characters of a fingerprint, or the text NULL."""
    return F.coalesce(F.substring(_c(hash_value), 1, 8), F.lit("NULL"))


def normalize_user(user: Column | str) -> Column:
    """Null or empty user id becomes UNKNOWN; nothing is trimmed."""
    u = _c(user)
    return F.when(u.isNull() | (u == ""), F.lit(UNKNOWN_USER)).otherwise(u)


def normalize_tenant(tenant: Column | str, allowed: list[str] | None, fallback: str = "retail") -> Column:
    """Tenant kept when allowed (exact match), else the fallback; unchanged without a list."""
    t = _c(tenant)
    if allowed is None:
        return t
    return F.when(t.isNotNull() & t.isin(list(allowed)), t).otherwise(F.lit(fallback))


# ------------------------------------------------------------------------ time
def parse_feed_time(date_text: Column | str) -> Column:
    """Instant of a feed date text (naive means UTC); null unless of the accepted form."""
    d = _c(date_text)
    return F.when(d.rlike(P.RE_FEED_DATE), d.try_cast("timestamp"))


def parse_local_wallclock(date_text: Column | str) -> Column:
    """Instant of a KST wall-clock text such as ``2025-08-03 14:22:01``; null otherwise."""
    d = _c(date_text)
    return F.when(d.rlike(P.RE_FILE_DATE), F.concat(d, F.lit(KST)).try_cast("timestamp"))


def kst(ts: Column | str) -> Column:
    """Wall-clock time at +09:00 of an instant (session zone UTC)."""
    return F.from_utc_timestamp(_c(ts), KST)


def day_key(ts: Column | str) -> Column:
    """Business day ``YYYYMMDD``: the KST calendar date of an instant."""
    return F.date_format(kst(ts), "yyyyMMdd")


def local_text(ts: Column | str) -> Column:
    """ISO text at +09:00; six fraction digits unless the microseconds are zero."""
    local = kst(ts)
    micros = F.pmod(F.unix_micros(_c(ts)), F.lit(1_000_000))
    base = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.format_string("%06d", micros)))
    return F.when(_c(ts).isNotNull(), F.concat(base, frac, F.lit(KST)))


# ------------------------------------------------------------------------- ids
def make_conv_id(day: Column | str, seq: Column | str) -> Column:
    """``day_seq`` with the sequence padded to at least five digits, never cut."""
    s = _c(seq)
    return F.when(_c(day).isNotNull() & s.isNotNull(), F.format_string("%s_%05d", _c(day), s))


def id_day(conv_id: Column | str) -> Column:
    """The 8-digit day of an ``YYYYMMDD_<digits>`` id; null for other ids."""
    c = _c(conv_id)
    return F.when(c.rlike(P.RE_ID_DIGITS), F.substring(c, 1, 8))


def id_seq(conv_id: Column | str) -> Column:
    """The numeric sequence of an ``YYYYMMDD_<digits>`` id; null for other ids."""
    c = _c(conv_id)
    return F.when(c.rlike(P.RE_ID_DIGITS), F.substring(c, 10, 1 << 20).try_cast("bigint"))


def valid_seq(conv_id: Column | str) -> Column:
    """Sequence of a well-formed id (five or more digits), else null."""
    c = _c(conv_id)
    return F.when(c.rlike(P.RE_ID), F.substring(c, 10, 1 << 20).try_cast("bigint"))


def id_class(conv_id: Column | str, pattern: str = "long") -> Column:
    """normal, with_hash (under the ``long`` or ``legacy`` definition) or other."""
    c = _c(conv_id)
    bad = {"long": P.RE_ID_LONG, "legacy": P.RE_ID_LEGACY}[pattern]
    return (
        F.when(c.rlike(P.RE_ID), F.lit("normal"))
        .when(c.rlike(bad), F.lit("with_hash"))
        .otherwise(F.lit("other"))
    )


def malformed(conv_id: Column | str, policy: str = "long") -> Column:
    """Whether an id is removed by a repair policy: long, legacy or strict."""
    c = _c(conv_id)
    normal = F.coalesce(c.rlike(P.RE_ID), F.lit(False))
    if policy == "strict":
        return ~normal
    bad = {"long": P.RE_ID_LONG, "legacy": P.RE_ID_LEGACY}[policy]
    return ~normal & F.coalesce(c.rlike(bad), F.lit(False))


# ------------------------------------------------------------------------ text
def preview(text: Column | str, n: int, ellipsis: bool = True) -> Column:
    """First ``n`` code points; with ``ellipsis`` add ``...`` only when text was cut."""
    t = _c(text)
    cut = F.substring(t, 1, n)
    if not ellipsis:
        return cut
    return F.when(F.length(t) > n, F.concat(cut, F.lit("..."))).otherwise(t)


def click_flag(text: Column | str) -> Column:
    """``o`` if a word character is directly followed by ``(KR:<digits>)``, else ``x``."""
    return F.when(F.coalesce(_c(text).rlike(P.RE_CLICK), F.lit(False)), F.lit("o")).otherwise(F.lit("x"))


def strip_suffix(text: Column | str) -> Column:
    """Remove one trailing topic word (at the end or before one final newline)."""
    return F.regexp_replace(_c(text), P.RE_SUFFIX, "")


def count_tokens(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_c(text), F.lit(P.RE_TOKEN)).cast("int")


def normalize_text(text: Column | str) -> Column:
    """Collapse blank-line runs to one blank line, middle-dot runs to a space, dot runs to one dot."""
    t = F.regexp_replace(_c(text), P.RE_BLANK, "\n\n")
    t = F.regexp_replace(t, "·+", " ")
    return F.regexp_replace(t, r"\.+", ".")


def term_spans(text: Column | str, term: str) -> Column:
    """Every whole-word occurrence of ``term`` as (term, start, end) in code points.

    Splitting on the term pattern gives the gaps between matches; as the term is
    a literal, each match has the term's length, so offsets follow from gap lengths.
    """
    t = _c(text)
    gaps = F.split(t, P.whole_term(term), -1)
    n = len(term)
    lengths = F.transform(gaps, lambda g: F.length(g))
    starts = F.transform(
        F.slice(lengths, 1, F.greatest(F.size(gaps) - 1, F.lit(0))),
        lambda _, i: F.aggregate(F.slice(lengths, 1, i + 1), F.lit(0), lambda a, b: a + b) + i * n,
    )
    spans = F.transform(
        starts,
        lambda s: F.struct(F.lit(term).alias("term"), s.cast("int").alias("start"), (s + n).cast("int").alias("end")),
    )
    return F.when(t.isNotNull(), spans)


def contains_terms(text: Column | str, terms: list[str]) -> Column:
    """Array aligned with ``terms``: whole-word presence of each term."""
    t = _c(text)
    return F.when(t.isNotNull(), F.array(*[t.rlike(P.whole_term(term)) for term in terms]))


def l2_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two equal-length vectors, in double precision."""
    sq = F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def days_between(spark, first: str, last: str):
    """One row per business day ``YYYYMMDD`` from ``first`` to ``last`` inclusive."""
    start = F.to_date(F.lit(first), "yyyyMMdd")
    end = F.to_date(F.lit(last), "yyyyMMdd")
    return spark.range(1).select(F.explode(F.sequence(start, end)).alias("d")).select(
        F.date_format("d", "yyyyMMdd").alias("day")
    )


def day_of(as_of, offset_days: int = 0) -> str:
    """``YYYYMMDD`` of a date plus ``offset_days`` (-1 for the day before); "today" is the caller's ``as_of``."""
    import datetime as _dt

    return (as_of + _dt.timedelta(days=offset_days)).strftime("%Y%m%d")
