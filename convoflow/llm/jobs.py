"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoflow.llm import fingerprints, language_id, near_duplicates, packing, page_text, passages, periodic_runs, ranked_search, secrets, segmentations, vector_search, web_archive
from convoflow.session import ensure_utc

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ensure_utc(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, by a hash of the id, is never learned from."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(documents, ~held_out)
    predicted = language_id.identify(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(packing.TOKENIZER_FILE))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that earlier documents also have."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known format and the positions of all secrets, per document."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secrets.joined(spans, secrets.KINDS[:3])
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(base.cast("binary"), 256).alias("base_sha256"), secrets.joined(spans).alias("spans"), count("random"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited text and of the next document."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.search(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three sampled segmentations of every document's whole text, for training with subword regularisation."""
    return segmentations.sampled_segmentations(_table(spark, folder, "documents"), ["doc_id"], tokenizer_file(PIECE_MODEL_FILE))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that each benchmark item's terms rank highest."""
    blocks = ranked_search.index(_table(spark, folder, "documents"))
    return ranked_search.search(blocks, _table(spark, folder, "benchmark"))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and hashes of all runs and of the text without repeats."""
    found = periodic_runs.find_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    counted = found.select("*", longest.alias("longest"))
    return counted.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from WARC archives: size and digest of its payload, and what it refers to."""
    archives = web_archive.write_archives(_table(spark, folder, "pages"))
    records = web_archive.read_records(web_archive.normalise(spark, archives))
    page = lambda name: F.regexp_extract(name, f"{web_archive.ID_PREFIX}(-?[0-9]+)", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
