"""Embedding jobs: nearest passages, answer gating, prompts, embeddings, annotation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.functions.core import trimmed
from convoflow.operators import annotate as AN
from convoflow.operators import labels as L
from convoflow.operators import usage as U
from convoflow.operators import vectors as V
from convoflow.plans.store import materialise
from convoflow.sources.tables import Tables

DEFAULT_TEMPLATE = "질문: {query}\n참고: {context}\n답변:"


def _keep(spark: SparkSession):
    """Cache each part of the search index (memory, spilling to disk), so it is built once per search."""
    return lambda df, label: df.persist(StorageLevel.MEMORY_AND_DISK)


def nearest_context(spark: SparkSession, base: str) -> DataFrame:
    """Exact closest help passage for each question embedding."""
    return V.nearest_context(Tables(spark, base).text_vectors, keep=_keep(spark))


def approx_nearest_context(spark: SparkSession, base: str, probes: int = V.PROBES) -> DataFrame:
    """Approximate closest help passage, scanning only the nearest cells."""
    return V.approx_nearest_context(Tables(spark, base).text_vectors, probes, keep=_keep(spark)).drop("context_text")


def distance_gate(
    spark: SparkSession, base: str, threshold: float = V.DEFAULT_THRESHOLD, fallback: str = V.DEFAULT_FALLBACK
) -> DataFrame:
    """Answer from the nearest passage only when it is close enough."""
    return V.distance_gate(V.nearest_context(Tables(spark, base).text_vectors, keep=_keep(spark)), threshold, fallback)


def help_gaps(spark: SparkSession, base: str, threshold: float = V.DEFAULT_THRESHOLD) -> DataFrame:
    """Questions that no help passage covers, by text: what to write next.

    For a covered question it is enough to know one passage within the threshold; the others need their nearest.
    """
    t = Tables(spark, base)
    return U.help_gaps(t.conv_log, V.nearest_context(t.text_vectors, keep=_keep(spark), enough=threshold), threshold)


def build_prompts(spark: SparkSession, base: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """A prompt for each pending question, filled with its nearest passage.

    Passages are searched only for the vectors that the prompts use.
    """
    t = Tables(spark, base)
    todo = L.pending(t.conv_log, t.stock_labels, t.click_flags).where(F.col("content").isNotNull())
    vecs = t.text_vectors
    questions = vecs.where(F.col("kind") == "question")
    own = questions.groupBy(F.col("ref_id").alias("conv_id")).agg(F.min("vec_id").alias("vec_id"))
    own = own.join(todo.select("conv_id"), "conv_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    searched = vecs.where(F.col("kind") == "context").unionByName(questions.join(own, "vec_id", "left_semi").select(*vecs.columns))
    nearest = V.nearest_context(searched, keep=_keep(spark)).select("vec_id", "context_text")
    ctx = own.join(nearest, "vec_id", "left").select("conv_id", "context_text")
    rows = todo.select("conv_id", "content").join(ctx, "conv_id", "left")
    prompt = V.fill_template(template, F.col("content"), F.coalesce(F.col("context_text"), F.lit("")))
    return rows.select("conv_id", prompt.alias("prompt"))


def embed_text(spark: SparkSession, base: str) -> DataFrame:
    """A dense vector for every stored question and help passage.

    Texts are embedded once each (distinct) and joined back to their ids.
    """
    t = Tables(spark, base)
    questions = t.conv_log.where((F.col("qa") == "Q") & F.col("content").isNotNull()).select(
        F.lit("question").alias("kind"), F.col("conv_id").alias("ref_id"), F.col("content").alias("text")
    )
    passages = (
        t.text_vectors.where((F.col("kind") == "context") & F.col("text").isNotNull())
        .select(F.lit("context").alias("kind"), "ref_id", "text")
        .distinct()
    )
    items = questions.unionByName(passages)
    vectors = AN.hashed_embedding(items.select("text").distinct())
    return items.join(vectors, "text").select("kind", "ref_id", "text", F.lit(AN.HASHED_MODEL).alias("model"), "vec")


def llm_annotate(spark: SparkSession, base: str, make_client=AN.offline_stock_client) -> DataFrame:
    """Label distinct question texts with a language model; replies and errors per question.

    The replies are written first, so the model is asked once however often the result is read.
    """
    qs = Tables(spark, base).conv_log.where((F.col("qa") == "Q") & F.col("content").isNotNull())
    replies = AN.annotate_texts(
        qs.select(F.col("content").alias("text")), make_client, lambda q: AN.STOCK_GUIDELINE.replace("{query}", q)
    )
    replies = materialise(spark, replies, "replies")
    vote = F.when(trimmed("response") == "종목", F.lit("o")).when(F.col("response").isNotNull(), F.lit("x"))
    return qs.select("conv_id", F.col("content").alias("text")).join(replies, "text").select(
        "conv_id", "text", "response", "error", vote.alias("llm_vote")
    )
