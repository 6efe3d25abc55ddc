"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from convoflow.llm import jobs, periodic_runs


def brute(words, least=12):
    """(start, length, period) of all runs, by comparing words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            stop = at
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - at >= max(least, 2 * q):
                found.setdefault((at, stop + q - at), q)
            at = stop + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts():
    rng = random.Random(7)
    out = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "a\x0bb c  " * 20, "ab " * 700]
    for n in (20, 60, 300, 900):
        for letters in (2, 3, 30):
            words = [rng.choice("abcdefghijklmnopqrstuvwxyzäöü가나")[:1] if letters > 3 else rng.choice("abc"[:letters]) for _ in range(n)]
            for _ in range(rng.randrange(4)):
                a, p = rng.randrange(n), rng.randrange(1, n // 3)
                stop = min(n, a + rng.randrange(2 * p, 6 * p + 2))
                words[a:stop] = [words[a + i % p] if a + i % p < n else "z" for i in range(stop - a)]
            out.append(rng.choice((" ", "\n\n")).join(words))
    return out


@pytest.mark.parametrize("tile", [64, 1 << 17])
def test_same_runs_as_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    monkeypatch.setattr(periodic_runs, "COMPARED", 500)
    rows = [(k, t, "x") for k, t in enumerate(texts())] + [(None, "b c " * 9, "y"), (5, "a " * 12, "repeated id"), (5, "a " * 12, "repeated id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    expected, report = [], []
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc, runs, collapsed if runs else None))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        report.append((doc, len(runs), *best, best[1] and 1000 * best[1] // best[2], sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(collapsed)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(documents).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sorted((tuple(r) for r in jobs.run_report(documents).collect()), key=str) == sorted(report, key=str)


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
