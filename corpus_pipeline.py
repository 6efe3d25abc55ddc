"""A training corpus from raw documents, in five stages.

Every stage takes and returns the columns of ``documents``; the last returns the packed
pieces. ``run`` writes each stage's result to the shared work folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.llm import language_id, near_duplicates, packing, passages, secrets
from convoflow.llm.jobs import tokenizer_file
from convoflow.llm.storage import staged
from convoflow.operators.sequence import sized
from convoflow.session import ensure_utc

REDACTED = "[secret]"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters (null texts too) or in no language that the labelled ones teach; repeated rows stay."""
    model = language_id.fit(docs, F.lit(True))
    plain = [f"_{k}" for k in range(len(docs.columns))]  # so that no column has a name of the prediction's
    text = F.col(plain[docs.columns.index("text")]).alias("text")
    return language_id.identify(docs.toDF(*plain).select("*", text), model, plain).where("known").select(*plain).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows that share an id stay together."""
    classes = staged(near_duplicates.near_duplicates(docs).where("doc_id != class_id").select("doc_id"), "duplicates")
    return docs.join(sized(classes), "doc_id", "left_anti").select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text, where doc_id also tells rows with the same id and different texts apart."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def _replaced(docs: DataFrame, found: DataFrame, by: str) -> DataFrame:
    """Put ``by`` in place of spans (a row of ``_keyed`` id, start and end each); overlapping ones count as one."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done, span):
        new = span["start"] >= done["at"]
        before = F.substring("text", (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.when(new, F.concat(done["out"], before, F.lit(by))).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text")))
    spans = found.groupBy(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_hash").alias("_hash")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    joined = docs.join(sized(staged(spans, "replaced")), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    text = F.when(F.size("_spans") > 0, F.aggregate("_spans", begin, step, rest)).otherwise(F.col("text"))
    changed = joined.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which no word is left go.

    Null texts and texts without a word go too. Of repeated rows none counts as earlier than the
    other; other columns stay as they are.
    """
    return _replaced(docs, passages.repeated_passages(_keyed(docs)), " ").where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all rows stay, also repeated ones and null texts."""
    found = secrets.find_secrets(_keyed(docs)).select("doc_id", F.inline("spans"))
    return _replaced(docs, found, REDACTED)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences; a null text is packed as an empty one."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER_FILE))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = ensure_utc(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
