"""Dictionary matching over texts with an Aho-Corasick automaton.

A dictionary of stock names and codes has a few thousand entries and is used in one pass.
A larger one is cut into parts of at most ``PART_TERMS`` terms, in descending order, and the
texts pass each part in turn, so a task never holds more than one part. The result is the
same for any size of the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from convoflow.schemas import SPAN

# Terms sent to every executor at a time.
PART_TERMS = 200_000

# The automaton of the part in use, one per Python worker.
_CURRENT: dict[str, tuple] = {}


def term_parts(terms: DataFrame, column: str = "ticker", size: int = PART_TERMS) -> Iterator[list[str]]:
    """Distinct non-null terms in descending order, in lists of at most ``size``; at least one list."""
    distinct = terms.select(F.col(column).alias("term")).where("term is not null").distinct()
    rest = distinct
    while True:
        part = [r["term"] for r in rest.orderBy(F.desc("term")).limit(size).collect()]
        yield part
        if len(part) < size:
            return
        rest = distinct.where(F.col("term") < F.lit(part[-1]))


def _automaton(bc):
    terms = bc.value
    if "terms" not in _CURRENT or _CURRENT["terms"][0] is not terms:
        import ahocorasick

        a = ahocorasick.Automaton()
        for t in terms:
            if t:
                a.add_word(t, t)
        if len(a) == 0:
            a.add_word("\x00\x00never", "\x00\x00never")
        a.make_automaton()
        _CURRENT["terms"] = (terms, a)
    return _CURRENT["terms"][1]


def _pass_parts(rows: DataFrame, terms: DataFrame, step: Callable, keep: Callable, size: int) -> DataFrame:
    """Apply ``step(rows, part)`` for every part of the dictionary; ``keep`` writes the rows between two parts."""
    spark = rows.sparkSession
    for number, part in enumerate(term_parts(terms, size=size)):
        if number:
            rows = keep(rows)
        rows = step(rows, spark.sparkContext.broadcast(part))
    return rows


def contains_any(rows: DataFrame, text: str, terms: DataFrame, out: str, keep: Callable, size: int = PART_TERMS) -> DataFrame:
    """Add ``out``: the text contains a dictionary term as a substring (false for null)."""

    def step(rows: DataFrame, bc) -> DataFrame:
        has_empty = "" in bc.value

        @F.pandas_udf(BooleanType())
        def found(s: pd.Series) -> pd.Series:
            a = _automaton(bc)
            return pd.Series([t is not None and (has_empty or next(a.iter(t), None) is not None) for t in s], dtype="bool")

        return rows.withColumn(out, F.col(out) | found(text))

    return _pass_parts(rows.withColumn(out, F.lit(False)), terms, step, keep, size)


def remove_counting(text: str, a) -> tuple[str, int]:
    """Visit terms in descending order; each present term counts once and its first
    occurrence is deleted before the next test. Returns the text left and the count.

    Only terms present in the current text can count, so the next counted term is
    the greatest present term below the last visited one; the text changes only
    at a deletion, so one scan per counted term suffices.
    """
    count = 0
    last = None
    while True:
        best = max((t for _, t in a.iter(text) if last is None or t < last), default=None)
        if best is None:
            return text, count
        i = text.find(best)
        text = text[:i] + text[i + len(best):]
        count += 1
        last = best


def count_patterns(rows: DataFrame, text: str, terms: DataFrame, out: str, keep: Callable, size: int = PART_TERMS) -> DataFrame:
    """Add ``out``: the number of terms found when each found term is removed before the next test (0 for null)."""

    def step(rows: DataFrame, bc) -> DataFrame:
        @F.pandas_udf("rest string, found int")
        def removed(s: pd.Series) -> pd.DataFrame:
            a = _automaton(bc)
            return pd.DataFrame([(None, 0) if t is None else remove_counting(t, a) for t in s], columns=["rest", "found"])

        passed = rows.withColumn("_passed", removed("_rest"))
        return passed.withColumns({"_rest": F.col("_passed.rest"), out: F.col(out) + F.col("_passed.found")}).drop("_passed")

    counted = rows.withColumns({"_rest": F.col(text), out: F.lit(0)})
    return _pass_parts(counted, terms, step, keep, size).drop("_rest")


def _word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def whole_words(text: str, a) -> list[dict]:
    """Every whole-word occurrence of a term, overlapping ones too."""
    found = []
    for last, term in a.iter(text):
        start, end = last - len(term) + 1, last + 1
        if not (start and _word(text[start - 1])) and not (end < len(text) and _word(text[end])):
            found.append({"term": term, "start": start, "end": end})
    return found


def dictionary_spans(rows: DataFrame, text: str, terms: DataFrame, out: str, keep: Callable, size: int = PART_TERMS) -> DataFrame:
    """Add ``out``: non-overlapping whole-word matches (term, start, end) in code points, null for null.

    Matches are taken from left to right; of those with one start, the first term in ascending order wins.
    """

    def step(rows: DataFrame, bc) -> DataFrame:
        @F.pandas_udf(SPAN)
        def found(s: pd.Series) -> pd.Series:
            a = _automaton(bc)
            return pd.Series([None if t is None else whole_words(t, a) for t in s], dtype="object")

        return rows.withColumn(out, F.concat(out, found(text)))

    every = _pass_parts(rows.withColumn(out, F.array().cast(SPAN)), terms, step, keep, size)
    in_order = F.array_sort(F.transform(out, lambda s: F.struct(s["start"].alias("start"), s["term"].alias("term"), s["end"].alias("end"))))
    taken = F.aggregate(
        in_order,
        F.array().cast(SPAN),
        lambda done, s: F.when(
            s["start"] >= F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)),
            F.concat(done, F.array(F.struct(s["term"].alias("term"), s["start"].alias("start"), s["end"].alias("end")))),
        ).otherwise(done),
    )
    return every.withColumn(out, taken)
