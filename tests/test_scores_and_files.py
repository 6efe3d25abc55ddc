"""Stored model outputs and spreadsheet exports against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convoflow.plans import files, models
from tests.conftest import rows_of

FILE_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _scores(folder):
    rows = pq.read_table(f"{folder}/model_scores.parquet").to_pylist()
    uniq = {}
    for r in rows:
        uniq.setdefault((r["conv_id"], r["scored_at"]), r)
    return list(uniq.values())


def _p_enc(logits):
    if logits is None or len(logits) != 2 or any(x is None for x in logits):
        return None
    return 1.0 / (1.0 + math.exp(logits[1] - logits[0]))


def _reply(raw):
    if raw.startswith("Error"):
        return None
    i = raw.find("[/INST]")
    return raw if i < 0 else raw[i + len("[/INST]"):].strip()


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_decode_and_reply(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = _scores(folder)
    want = Counter()
    for r in rows:
        p = _p_enc(r["enc_logits"])
        label = None if p is None else ("o" if r["enc_logits"][0] >= r["enc_logits"][1] else "x")
        want[(r["conv_id"], _naive(r["scored_at"]), None if p is None else round(p, 9), label)] += 1
    assert Counter(rows_of(models.decode_scores(spark, folder))) == want
    want_reply = Counter()
    for r in rows:
        if r["llm_raw"] is None:
            continue
        rep = _reply(r["llm_raw"])
        vote = None if rep is None else int(rep == "종목")
        want_reply[(r["conv_id"], _naive(r["scored_at"]), r["llm_raw"].startswith("Error"), rep, vote)] += 1
    assert Counter(rows_of(models.extract_llm_reply(spark, folder))) == want_reply


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_weighted_ensemble(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    latest = {}
    for r in _scores(folder):
        if r["conv_id"] not in latest or r["scored_at"] > latest[r["conv_id"]]["scored_at"]:
            latest[r["conv_id"]] = r
    want = Counter()
    for cid, r in latest.items():
        p1 = None
        if r["llm_raw"] is not None:
            rep = _reply(r["llm_raw"])
            p1 = None if rep is None else float(rep == "종목")
        aux = r["aux_proba"]
        p3 = aux[1] if aux is not None and len(aux) >= 2 else None
        terms = [(0.5, p1), (0.25, _p_enc(r["enc_logits"])), (0.25, p3)]
        s_o = sum(w * p for w, p in terms if p is not None)
        s_x = sum(w * (1 - p) for w, p in terms if p is not None)
        want[(cid, round(s_o, 9), round(s_x, 9), "o" if s_o > s_x else "x")] += 1
    got = Counter((a, round(b, 9), round(c, 9), d) for a, b, c, d in rows_of(models.weighted_ensemble(spark, folder)))
    assert got == want


def _file_rows(folder):
    rows = pq.read_table(f"{folder}/file_log_rows.parquet").to_pylist()
    uniq = {}
    for r in rows:
        uniq.setdefault((r["file_name"], r["file_mtime"], r["row_idx"]), r)
    latest = {}
    for (name, mtime, _), r in uniq.items():
        latest[name] = max(latest.get(name, mtime), mtime)
    return [r for k, r in uniq.items() if latest[k[0]] == k[1]]


def _local(text):
    if not isinstance(text, str) or not FILE_DATE.match(text):
        return None
    frac = re.search(r"\.(\d+)$", text)
    norm = text if not frac else text[: frac.start()] + "." + frac.group(1).ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(norm.replace(" ", "T"))
    except ValueError:
        return None


def test_read_log_files_keeps_versions(spark, odd):
    got = files.read_log_files(spark, odd)
    src = pq.read_table(f"{odd}/file_log_rows.parquet").num_rows
    assert got.count() == src
    rejects = files.file_rejects(spark, odd)
    assert rejects.count() == got.where("not date_ok").count()


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_accuracy(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    latest = {}
    for r in _scores(folder):
        if r["conv_id"] not in latest or r["scored_at"] > latest[r["conv_id"]]["scored_at"]:
            latest[r["conv_id"]] = r
    labels = {(r["conv_id"], r["ensemble"]) for r in pq.read_table(f"{folder}/stock_labels.parquet").to_pylist()}
    pairs = correct = 0
    for cid, ens in labels:
        s = latest.get(cid)
        if s is None or _p_enc(s["enc_logits"]) is None:
            continue
        pairs += 1
        correct += ("o" if s["enc_logits"][0] >= s["enc_logits"][1] else "x") == ens
    got = rows_of(models.accuracy(spark, folder))
    assert got == [(pairs, correct, round(correct / pairs, 9) if pairs else None)]
