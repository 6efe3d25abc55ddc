"""Secrets in text: known formats, and strings that pass a battery of randomness tests.

Assignments to password-like names, access key ids and long hexadecimal runs are found by
their format. Keys without such a format look like random draws from the alphabet of some
encoding. For every long unbroken string with letters and digits the encoding is inferred and
four tests ask whether its symbols are random: chi-squared tests of their uniformity and of the mix of
upper case, lower case and other signs, a test of the runs within one of these classes (words have
long ones) and a serial correlation test. Strings for which randomness is rejected
are ordinary text. The Benjamini-Hochberg rule sets the level of rejection for each length
class by itself, since the tests can reject little in short strings; it bounds the share of
real keys among the strings that are dismissed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoflow.llm.shingles import code_points, groups
from convoflow.llm.storage import staged

KINDS = ("assign", "access", "hex", "random")
LEAST_HEX, LEAST_ACCESS, LEAST_VALUE, LEAST_RANDOM = 16, 18, 12, 20
FALSE_DISMISSALS = 0.05

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_HEX_TABLE = np.zeros(128, dtype=bool)
_HEX_TABLE[[ord(c) for c in _ALPHABETS["hex"]]] = True
_KEY_TABLE = np.zeros(128, dtype=bool)
_KEY_TABLE[[ord(c) for c in {*_ALPHABETS["base64"], *_ALPHABETS["base64url"]}]] = True


def _tail(z: float) -> float:
    """Probability that a standard normal value exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding(text: str) -> str | None:
    """The smallest alphabet that holds ``text``; none for words and numbers."""
    if not (re.search("[0-9]", text) and re.search("[A-Za-z]", text)):
        return None
    return next((name for name, alphabet in _ALPHABETS.items() if not set(text) - set(alphabet)), None)


def parts(text: str) -> list[tuple[int, int]]:
    """The spans of an unbroken string that can be keys: all of it if one alphabet holds its signs.

    Else the string joins several parts, as a web address does. A key may hold + and / or else
    - and _, so both the parts between the former and those between the latter count; they can overlap.
    """
    if not (re.search("[+/]", text) and re.search("[-_]", text)):
        return [(0, len(text))]
    return sorted({m.span() for between in ("[^+/]+", "[^-_]+") for m in re.finditer(between, text) if len(m[0]) >= LEAST_RANDOM})


def _chi_squared(counts: np.ndarray, expected: np.ndarray) -> float:
    """p-value of Pearson's test by the cube-root approximation."""
    free = len(counts) - 1
    chi = float(((counts - expected) ** 2 / expected).sum())
    return _tail(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))


def _classes(text: str) -> np.ndarray:
    """0 for upper case, 1 for lower case, 2 for digits and signs, of every character."""
    return np.array([0 if c.isupper() else 1 if c.islower() else 2 for c in text])


def randomness(text: str, alphabet: str) -> float:
    """Combined p-value (Fisher) of the hypothesis that ``text`` is drawn evenly from ``alphabet``."""
    values = np.array([alphabet.index(c) for c in text], dtype=np.float64)
    n, size = len(values), len(alphabet)
    bins = max(2, min(size, n // 5))
    edges = np.arange(bins + 1) * size // bins
    uniform = _chi_squared(np.histogram(values, edges)[0], np.diff(edges) * n / size)
    share = np.bincount(_classes(alphabet), minlength=3) / size
    classes, used = _classes(text), share > 0
    mixed = _chi_squared(np.bincount(classes, minlength=3)[used], n * share[used])
    same = float((share**2).sum())
    spread = math.sqrt((n - 1) * same * (1 - same) + 2 * (n - 2) * (float((share**3).sum()) - same**2))
    turns = _tail(((n - 1) * (1 - same) - int((classes[1:] != classes[:-1]).sum()) - 0.5) / spread)
    centred = values - values.mean()
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))) * math.sqrt(n))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, mixed, turns, serial))
    return math.exp(-half) * (1 + half + half**2 / 2 + half**3 / 6)


def _runs(inside: np.ndarray, bounds: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of every maximal run of ``least`` or more true entries within one text."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = edge[0] = edge[-1] = True
    at = np.flatnonzero(edge)
    long = np.flatnonzero(np.diff(at) >= least)
    long = long[inside[at[long]]] if len(inside) else long
    start, end = at[long], at[long + 1]
    text = np.searchsorted(bounds, start, side="right") - 1
    return list(zip(text.tolist(), (start - bounds[text]).tolist(), (end - bounds[text]).tolist(), strict=True))


def scan(texts: list[str]) -> list[list[tuple[str, int, int, int, float]]]:
    """(kind, start, end, length class, p) per text; p and class are only set for random candidates."""
    found: list[list] = [[] for _ in texts]
    for k, text in enumerate(texts):
        lower = text.lower()
        if any(name in lower for name in _NAMES):
            found[k] += [("assign", *m.span(), 0, 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
        if "AKIA" in text:
            found[k] += [("access", *m.span(), 0, 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    points, bounds = code_points(texts)
    points = np.minimum(points, 127)
    for k, start, end in _runs(_HEX_TABLE[points], bounds, LEAST_HEX):
        found[k].append(("hex", start, end, 0, 1.0))
    known = [[(a, b) for _, a, b, _, _ in x] for x in found]
    for k, first, last in _runs(_KEY_TABLE[points], bounds, LEAST_RANDOM):
        for start, end in ((first + a, first + b) for a, b in parts(texts[k][first:last])):
            if not any(a < end and start < b for a, b in known[k]):
                name = encoding(text := texts[k][start:end])
                if name:
                    found[k].append(("random", start, end, int(math.log2(end - start) * 2), randomness(text, _ALPHABETS[name])))
    return found


def find_secrets(documents: DataFrame, false_dismissals: float = FALSE_DISMISSALS) -> DataFrame:
    """doc_id and ``spans`` of every row: array of (kind, start, end), by start, then kind.

    Positions count code points of the whole text, end exclusive. Kinds: ``assign``,
    ``access``, ``hex`` and ``random``; the last never overlaps the other kinds. Null and empty
    texts have no spans; repeated rows are kept. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("p", pa.float64())])
    fields = "array<struct<kind string, start long, end long, size int, p double>>"

    def scanned(batches):
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                rows = [[dict(zip(span.names, s, strict=True)) for s in x] for x in scan(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    found = staged(documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id {kind}, found {fields}"), "spans")
    # p-values in steps of a hundredth of their logarithm: a table of bounded size.
    step = F.floor(-F.log(F.greatest("s.p", F.lit(1e-60))) * 100)
    levels = found.select(F.explode("found").alias("s")).where("s.kind = 'random'").groupBy("s.size", step.alias("step")).agg(F.count("*").alias("n"))
    by_size = Window.partitionBy("size")
    rank = F.sum("n").over(by_size.orderBy(F.desc("step")))
    levels = levels.select("size", "step", (F.exp(-F.col("step") / 100) <= rank / F.sum("n").over(by_size) * false_dismissals).alias("reject"))
    limits = {r["size"]: r["step"] for r in levels.where("reject").groupBy("size").agg(F.min("step").alias("step")).collect()}
    limit = F.create_map(*[F.lit(int(x)) for pair in limits.items() for x in pair]) if limits else F.create_map().cast("map<int,int>")

    def stays(s):
        return (s["kind"] != "random") | F.coalesce(F.floor(-F.log(F.greatest(s["p"], F.lit(1e-60))) * 100) < limit[s["size"]], F.lit(True))

    order = F.create_map(*[F.lit(x) for k, name in enumerate(KINDS) for x in (name, k)])
    kept = F.transform(F.filter("found", stays), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("o"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.sort_array(kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", spans.alias("spans"))


def joined(spans, among: tuple[str, ...] = KINDS):
    """``kind:start:end`` of the spans of some kinds, comma-joined."""
    some = F.filter(spans, lambda s: s["kind"].isin(*among))
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
