"""Language identification by cross-parsing.

For each language a suffix automaton holds a sample of labelled text. A text is parsed, from
left to right, into the longest phrases that occur in that sample. Text of the same language
needs few phrases, other text many; the phrase count, times the logarithm of the sample's
length and divided by the text's length, estimates the cross entropy in bits per character.
The language with the least cross entropy wins.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoflow.llm.shingles import code_points, groups

UNKNOWN = "und"
# Bound of the labelled sample: the automaton of a language covers this many characters.
SAMPLE_CHARS = 40_000
# Labelled documents read per language, on average, to fill that sample.
SAMPLE_DOCS = 300
# Phrases end at the edges of windows of this many characters, for every language alike.
WINDOW = 512
# A text of a known language parses into longer phrases than this, on average.
KNOWN_PHRASE_CHARS = 2.0
KNOWN_LEAST_CHARS = 20

_SPACE, _OTHER = 0, 1


@dataclass
class Model:
    """Transition tables per language. ``classes`` maps a code point to its symbol."""

    languages: list[str]
    classes: np.ndarray
    letters: np.ndarray
    symbols: int
    tables: list[np.ndarray]
    bits: np.ndarray


def _symbol_tables(samples: dict[str, str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols of code points: white space, digits and punctuation are one, unseen letters another."""
    seen = {c: i + 2 for i, c in enumerate(sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})[:250])}
    classes = np.zeros(65537, dtype=np.uint8)
    letters = np.zeros(65537, dtype=bool)
    for point in range(65536):
        char = chr(point)
        kind = unicodedata.category(char)[0]
        if kind in "LM":
            classes[point] = seen.get(char.lower()[0], _OTHER)
            letters[point] = kind == "L"
    classes[65536] = _OTHER
    return classes, letters, len(seen) + 2


def _encoded(texts: list[str], classes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with runs of separators as one, length per text, and whether it has a letter."""
    points, bounds = code_points(texts)
    astral = [i for i in np.flatnonzero(points > 65535) if chr(points[i]).isalpha()]
    points = np.minimum(points, 65536)
    codes = classes[points]
    keep = codes != _SPACE
    keep[1:] |= codes[:-1] != _SPACE
    has = letters[points]
    has[astral] = True
    total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
    return codes[keep], total(keep), total(has) > 0


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``codes``.

    Entry ``state + symbol`` is the next state, 0 for none; a state is named by its offset.
    """
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at >= 0:
            to = steps[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(code) == to:
                    steps[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.zeros((len(steps), symbols), dtype=np.int32)
    for state, out in enumerate(steps):
        for code, to in out.items():
            table[state, code] = to * symbols
    return table.ravel()


def phrases(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of longest-match phrases of each window; windows are in order of falling length."""
    count = np.ones(len(starts), dtype=np.int32)
    state = np.zeros(len(starts), dtype=np.int32)
    active = len(starts) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    for step, n in enumerate(active):
        code = codes[starts[:n] + step]
        to = table[state[:n] + code]
        ended = to == 0
        if step:
            count[:n] += ended
        state[:n] = np.where(ended, table[code], to)
    return count


def fit(documents: DataFrame, where: Column, sample_chars: int = SAMPLE_CHARS, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Automata from the labelled rows of ``documents`` that fulfil ``where``.

    Only ``text`` and ``lang`` are learned from. The sample is bounded: about ``sample_docs``
    documents of each language, picked by a hash of the text, and ``sample_chars``
    characters of those.
    """
    labelled = documents.where(where & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    chosen = F.lit(False)
    for lang, n in sorted(counts.items()):
        chosen |= (F.col("lang") == lang) & (pick <= int(1_000_003 * min(1.0, sample_docs / n)))
    part = F.substring("text", 1, sample_chars // 20)  # many documents, none of which fills the sample
    rows = labelled.where(chosen).select("lang", part.alias("text"), F.xxhash64("text").alias("at")).collect()
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["at"], r["text"])):
        have = samples.get(row["lang"], "")
        if len(have) < sample_chars:
            samples[row["lang"]] = f"{have} {row['text']}"[:sample_chars]
    samples = {k: v for k, v in samples.items() if any(c.isalpha() for c in v)}
    classes, letters, symbols = _symbol_tables(samples)
    tables, bits = [], []
    for lang in sorted(samples):
        codes, _, _ = _encoded([samples[lang]], classes, letters)
        tables.append(suffix_automaton(codes, symbols))
        bits.append(np.log2(len(codes) + 1))
    return Model(sorted(samples), classes, letters, symbols, tables, np.array(bits))


def score(texts: list[str], model: Model) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, mean phrase length and number of characters of each text."""
    codes, sizes, lettered = _encoded(texts, model.classes, model.letters)
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else sizes
    parts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), parts)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
    lengths = np.minimum(sizes[owner] - place, WINDOW)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, owner = (begins[owner] + place)[order], lengths[order], owner[order]
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), sizes
    counts = np.stack([np.bincount(owner, phrases(codes, starts, lengths, t), len(sizes)) for t in model.tables])
    entropy = counts * model.bits[:, None] / np.maximum(sizes, 1)
    best = entropy.argmin(axis=0)
    least = entropy[best, np.arange(len(sizes))]
    entropy[best, np.arange(len(sizes))] = np.inf
    second = entropy.min(axis=0) if len(model.languages) > 1 else np.full(len(sizes), np.inf)
    share = np.where(lettered, 1 - least / np.maximum(second, 1e-9), 0.0).clip(0, 1)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
    phrase = sizes / np.maximum(counts[best, np.arange(len(sizes))], 1)
    return names, share, phrase, sizes


def identify(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of every row, with ``lang_pred``, ``score`` and ``known``.

    The prediction depends on the whole ``text`` alone. ``lang_pred`` is ``und`` for null text
    or text without a letter (score 0). ``score`` runs from 0 (two languages fit equally well)
    to 1. ``known`` is false for ``und`` and for text of 20 or more characters that no learned
    language explains, with phrases under two characters on average. Equal texts get equal
    results; ties go to the language that comes first by name. Other columns are ignored.
    """
    keep = ["doc_id"] if keep is None else keep
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.select(*[F.col(c) for c in keep], F.col("text").alias("_text"))

    def predicted(batches):
        for batch in batches:
            for first, texts in groups(batch.column(len(keep))):
                names, share, phrase, sizes = score(texts, shared.value)
                known = [n != UNKNOWN and (s < KNOWN_LEAST_CHARS or p >= KNOWN_PHRASE_CHARS) for n, p, s in zip(names, phrase, sizes, strict=True)]
                kept = batch.slice(first, len(texts)).columns[: len(keep)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(share), pa.array(known)], [*keep, "lang_pred", "score", "known"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:-1])
    return columns.mapInArrow(predicted, f"{fields}, lang_pred string, score double, known boolean")
