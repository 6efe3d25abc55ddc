"""Model jobs: stored scores, training data, classifier training and scoring."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions import core as C
from convoflow.operators import labels as L
from convoflow.operators import ml as M
from convoflow.operators import scores as SC
from convoflow.plans.store import materialise
from convoflow.session import work_dir
from convoflow.sources.tables import Tables


def decode_scores(spark: SparkSession, base: str) -> DataFrame:
    """Encoder logits turned into a stock probability and a label."""
    return SC.decode_scores(Tables(spark, base).model_scores)


def extract_llm_reply(spark: SparkSession, base: str) -> DataFrame:
    """The language model's reply and its stock vote."""
    return SC.extract_llm_reply(Tables(spark, base).model_scores)


def weighted_ensemble(spark: SparkSession, base: str, w1: float = 0.5, w2: float = 0.25, w3: float = 0.25) -> DataFrame:
    """Weighted stock verdict of the three stored scorers."""
    return SC.weighted_ensemble(Tables(spark, base).model_scores, w1, w2, w3)


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of the stored encoder vote with stored labels."""
    t = Tables(spark, base)
    return SC.accuracy(t.model_scores, t.stock_labels)


def label_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how many questions each scorer judges and which share of them it calls stock questions.

    The dictionary judges one-word questions, the encoder those with usable logits, the classifier all.
    """
    t = Tables(spark, base)
    asked = t.conv_log.where((F.col("qa") == "Q") & F.col("content").isNotNull()).select("conv_id", "day", "content")
    usable = SC.usable_pair("enc_logits") & ~F.exists("enc_logits", F.isnan)
    votes = SC.latest_scores(t.model_scores).where(usable).select("conv_id", SC.encoder_vote("enc_logits").alias("encoder"))
    scored = M.model_scorer(current_model(spark, base))(L.ticker_hit(asked, t.tickers)).join(votes, "conv_id", "left")
    judged = {
        "dict": F.when(C.count_tokens("content") == 1, F.col("hit")),
        "enc": F.col("encoder") == "o",
        "clf": F.col("vote") == "o",
    }
    columns = []
    for name, stock in judged.items():
        columns += [F.count(stock).alias(f"{name}_n"), F.avg(stock.cast("double")).alias(f"{name}_share")]
    return scored.groupBy("day").agg(*columns)


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """Labelled training texts from stored questions."""
    t = Tables(spark, base)
    return M.training_set(t.conv_log, t.stock_labels)


TRAINING_SET_SQL = """
SELECT DISTINCT c.conv_id, c.content AS text, CASE WHEN s.ensemble = 'o' THEN 'stock' ELSE 'nstock' END AS label
FROM conv_log c JOIN stock_labels s USING (conv_id)
WHERE c.qa = 'Q' AND c.content IS NOT NULL
"""


def stratified_split(spark: SparkSession, base: str, seed: int = M.SPLIT_SEED) -> DataFrame:
    """Train, validation and test sets with exact per-label sizes."""
    t = Tables(spark, base)
    return M.stratified_split(M.training_set(t.conv_log, t.stock_labels), seed).select("conv_id", "label", "split")


def _fit(spark: SparkSession, base: str):
    """Split the labelled questions (written once: the fit passes over them several times) and fit."""
    t = Tables(spark, base)
    split = materialise(spark, M.stratified_split(M.training_set(t.conv_log, t.stock_labels)), "training-split")
    model = M.fit(split.where(F.col("split") == "train"))
    return model, split


def suspect_labels(spark: SparkSession, base: str, seed: int = M.SPLIT_SEED) -> DataFrame:
    """Stored stock labels with the verdict of the other labelled questions, for correction by hand."""
    t = Tables(spark, base)
    return M.suspect_labels(materialise(spark, M.training_set(t.conv_log, t.stock_labels), "labelled"), seed=seed)


def default_model_dir(spark: SparkSession, base: str) -> str:
    """Where the classifier trained on a folder's tables is kept: under the work folder."""
    return f"{work_dir(spark)}/models/{hashlib.md5(base.encode()).hexdigest()[:16]}"


def train_classifier(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Fit the classifier on the train split, save it (current and dated), and predict the test split."""
    model, split = _fit(spark, base)
    M.save_model(model, model_dir or default_model_dir(spark, base))
    return M.held_out_predictions(model, split.where(F.col("split") == "test"))


def current_model(spark: SparkSession, base: str, model_dir: str | None = None) -> PipelineModel:
    """The saved current classifier of a folder; trained and saved first when there is none."""
    folder = model_dir or default_model_dir(spark, base)
    try:
        return PipelineModel.load(f"{folder}/current")
    except Exception:  # no saved model yet
        model, _ = _fit(spark, base)
        M.save_model(model, folder)
        return model


def score_text(spark: SparkSession, base: str) -> DataFrame:
    """Stock probability and label of every stored question from the trained classifier."""
    return M.score_questions(current_model(spark, base), Tables(spark, base).conv_log)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support against human judgements."""
    return M.classification_report(Tables(spark, base).judged_questions, current_model(spark, base))
