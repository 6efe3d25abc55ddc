"""Training data, splits, the classifier's quality law and the labelling rule."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from convoflow.operators import ml as M
from convoflow.plans import models, text
from tests.conftest import rows_of



def test_stratified_split_sizes_and_stability(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    split = rows_of(models.stratified_split(spark, folder))
    by_label = Counter(r[1] for r in split)
    for label, n in by_label.items():
        counts = Counter(r[2] for r in split if r[1] == label)
        test_n = math.ceil(0.2 * n)
        val_n = math.ceil(0.1 * (n - test_n))
        assert counts["test"] == test_n and counts["val"] == val_n and counts["train"] == n - test_n - val_n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(models.stratified_split(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert Counter(again) == Counter(split)


def test_classifier_beats_majority_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    preds = rows_of(models.train_classifier(spark, folder))
    assert preds
    labels = Counter(r[1] for r in preds)
    majority = max(labels.values()) / len(preds)
    accuracy = sum(r[1] == r[3] for r in preds) / len(preds)
    assert all(0.0 <= r[2] <= 1.0 for r in preds)
    assert accuracy > majority


def test_classification_report_support(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    judged = pq.read_table(f"{folder}/judged_questions.parquet").to_pylist()
    truth = [(r["human_answer"] or "").strip().lower() for r in judged]
    truth = [t for t in truth if t in ("o", "x")]
    report = {r[0]: r for r in rows_of(models.classification_report(spark, folder))}
    assert report["o"][4] == truth.count("o") and report["x"][4] == truth.count("x")
    assert report["accuracy"][4] == len(truth)
    assert report["accuracy"][3] > max(truth.count("o"), truth.count("x")) / len(truth)


def test_training_set_rows(spark, small):
    got = models.training_set(spark, small)
    assert got.count() == got.select("conv_id", "label").distinct().count()
    assert set(r[0] for r in got.select("label").distinct().collect()) <= {M.STOCK, M.NOT_STOCK}
