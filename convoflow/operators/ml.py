"""Training data, splits and a text classifier for stock questions, on MLlib.

Korean questions often have no spaces between words, so the classifier uses
character n-grams (1 to 3) hashed into a sparse vector, IDF weighting and a
logistic regression. Everything runs as Spark ML stages; scoring is a plain
``transform`` that stays in the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.functions.core import trimmed
from convoflow.operators.sequence import ordered_sequence

STOCK, NOT_STOCK = "stock", "nstock"
SPLIT_SEED = 42
TEST_SHARE = 0.2
VAL_SHARE = 0.1
HASH_FEATURES = 1 << 18
# Parts of the labelled texts when each is judged by a classifier trained on the others.
JUDGING_PARTS = 4


def training_set(conv_log: DataFrame, stock_labels: DataFrame) -> DataFrame:
    """(conv_id, text, label) of labelled stored questions; label stock when ensemble is o."""
    qs = conv_log.where((F.col("qa") == "Q") & F.col("content").isNotNull()).select(
        "conv_id", F.col("content").alias("text")
    )
    labels = stock_labels.select(
        "conv_id", F.when(F.col("ensemble") == "o", F.lit(STOCK)).otherwise(F.lit(NOT_STOCK)).alias("label")
    ).distinct()
    return qs.join(labels, "conv_id").select("conv_id", "text", "label")


def stratified_split(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE, val_share: float = VAL_SHARE) -> DataFrame:
    """Add ``split``: per label, ceil(test_share n) test rows, ceil(val_share (n - test)) val, the rest train.

    Rows are ranked per label by an MD5 of (seed, conv_id, label), which does
    not depend on partitioning. Ranking is bucketed by the digest's first three
    hex digits (4,096 buckets per label), so no task sorts a whole label.
    """
    key = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), F.col("conv_id"), F.col("label")))
    keyed = rows.withColumn("_key", key).withColumn("_bucket", F.substring("_key", 1, 3))
    ranked = ordered_sequence(keyed, ["label"], ["_bucket"], ["_key", "conv_id"], "_rank")
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    test_n = F.ceil(n * F.lit(test_share))
    val_n = F.ceil((n - test_n) * F.lit(val_share))
    split = (
        F.when(F.col("_rank") <= test_n, F.lit("test"))
        .when(F.col("_rank") <= test_n + val_n, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return ranked.join(F.broadcast(counts), "label").withColumn("split", split).drop("_key", "_bucket", "_rank", "_n")


def classifier_pipeline() -> Pipeline:
    """Character 1-3-grams, hashed term frequencies, IDF and logistic regression."""
    chars = SQLTransformer(
        statement="SELECT *, filter(split(coalesce(text, ''), ''), c -> c != '') AS chars FROM __THIS__"
    )
    grams = [NGram(n=k, inputCol="chars", outputCol=f"g{k}") for k in (2, 3)]
    merge = SQLTransformer(statement="SELECT *, concat(chars, g2, g3) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=25, regParam=0.02, elasticNetParam=0.0)
    return Pipeline(stages=[chars, *grams, merge, tf, idf, lr])


def fit(train: DataFrame) -> PipelineModel:
    """Fit the classifier on (text, label) rows."""
    data = train.select("text", (F.col("label") == STOCK).cast("double").alias("y"))
    return classifier_pipeline().fit(data)


def p_stock(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p_stock`` (probability of the stock class) to rows with a ``text`` column."""
    keep = df.columns
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias("p_stock"))


def suspect_labels(rows: DataFrame, parts: int = JUDGING_PARTS, seed: int = SPLIT_SEED) -> DataFrame:
    """conv_id, label, p_stock and ``suspect`` of every labelled text: whether the other texts speak against its label.

    Texts are dealt into parts by a hash of the text and ``seed``. Each part is judged by a
    classifier trained on the others, so neither a label nor a copy of its text vouches for
    itself. Without other texts the probability is one half. ``rows`` are read many times.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(parts))
    judged = None
    for k in range(parts):
        others, own = rows.where(part != k), rows.where(part == k)
        scored = own.withColumn("p_stock", F.lit(0.5)) if others.isEmpty() else p_stock(fit(others), own)
        judged = scored if judged is None else judged.unionByName(scored)
    says_stock = F.col("p_stock") >= 0.5
    return judged.select("conv_id", "label", "p_stock", (says_stock != (F.col("label") == STOCK)).alias("suspect"))


def save_model(model: PipelineModel, model_dir: str, today: _dt.date | None = None) -> tuple[str, str]:
    """Save the model as ``current`` and as a copy named for the day; returns both paths."""
    today = today or _dt.date.today()
    current = f"{model_dir.rstrip('/')}/current"
    dated = f"{model_dir.rstrip('/')}/{today:%Y%m%d}"
    model.write().overwrite().save(current)
    model.write().overwrite().save(dated)
    return current, dated


def held_out_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """conv_id, label, p_stock, predicted (stock when p_stock >= 0.5) of test rows."""
    scored = p_stock(model, test.select("conv_id", "text", "label"))
    return scored.select(
        "conv_id",
        "label",
        "p_stock",
        F.when(F.col("p_stock") >= 0.5, F.lit(STOCK)).otherwise(F.lit(NOT_STOCK)).alias("predicted"),
    )


def score_questions(model: PipelineModel, conv_log: DataFrame) -> DataFrame:
    """conv_id, p_stock, label (o when p_stock >= 0.5) of every stored question with text."""
    qs = conv_log.where((F.col("qa") == "Q") & F.col("content").isNotNull()).select(
        "conv_id", F.col("content").alias("text")
    )
    scored = p_stock(model, qs)
    return scored.select("conv_id", "p_stock", F.when(F.col("p_stock") >= 0.5, F.lit("o")).otherwise(F.lit("x")).alias("label"))


def model_scorer(model: PipelineModel):
    """A scorer for the labelling rule: adds ``vote`` o/x from the classifier."""

    def score(df: DataFrame) -> DataFrame:
        scored = p_stock(model, df.withColumn("text", F.col("content")))
        return scored.drop("text").withColumn("vote", F.when(F.col("p_stock") >= 0.5, F.lit("o")).otherwise(F.lit("x"))).drop("p_stock")

    return score


def classification_report(judged: DataFrame, model: PipelineModel) -> DataFrame:
    """Per class o/x: precision, recall, f1, support; then accuracy, macro and weighted averages.

    Predictions are reduced to a (truth, pred) count table inside one
    aggregate; the metrics are arithmetic on that single row.
    """
    truth = F.lower(trimmed("human_answer"))
    rows = judged.select(F.col("content").alias("text"), truth.alias("truth")).where(F.col("truth").isin("o", "x"))
    pred = p_stock(model, rows).withColumn("pred", F.when(F.col("p_stock") >= 0.5, F.lit("o")).otherwise(F.lit("x")))

    def n(t, p):
        cond = F.lit(True)
        if t is not None:
            cond = cond & (F.col("truth") == t)
        if p is not None:
            cond = cond & (F.col("pred") == p)
        return F.count_if(cond).cast("bigint")

    c = pred.agg(
        n("o", "o").alias("oo"), n("o", "x").alias("ox"), n("x", "o").alias("xo"), n("x", "x").alias("xx")
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0)).cast("double")

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).cast("double")

    oo, ox, xo, xx = F.col("oo"), F.col("ox"), F.col("xo"), F.col("xx")
    m = c.select(
        ratio(oo, oo + xo).alias("p_o"), ratio(oo, oo + ox).alias("r_o"), (oo + ox).alias("s_o"),
        ratio(xx, xx + ox).alias("p_x"), ratio(xx, xx + xo).alias("r_x"), (xx + xo).alias("s_x"),
        ratio(oo + xx, oo + ox + xo + xx).alias("acc"), (oo + ox + xo + xx).alias("total"),
    ).select("*", f1(F.col("p_o"), F.col("r_o")).alias("f_o"), f1(F.col("p_x"), F.col("r_x")).alias("f_x"))

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s_o") + F.col(b) * F.col("s_x"), F.col("total"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    out = m.select(
        F.array(
            row("o", F.col("p_o"), F.col("r_o"), F.col("f_o"), F.col("s_o")),
            row("x", F.col("p_x"), F.col("r_x"), F.col("f_x"), F.col("s_x")),
            row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("total")),
            row("macro avg", (F.col("p_o") + F.col("p_x")) / 2, (F.col("r_o") + F.col("r_x")) / 2,
                (F.col("f_o") + F.col("f_x")) / 2, F.col("total")),
            row("weighted avg", wavg("p_o", "p_x"), wavg("r_o", "r_x"), wavg("f_o", "f_x"), F.col("total")),
        ).alias("rows")
    )
    return out.select(F.inline("rows"))
