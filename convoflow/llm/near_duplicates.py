"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the multiset of its five-word shingles. In ProbMinHash every distinct shingle
starts a Poisson process whose rate is its count; each arrival picks one of the signature's
registers and takes it if it is the earliest there. A shingle stops once its next arrival is
later than every register, so most stop after one. Two signatures agree in a register with
the probability Jaccard similarity of the documents. Links are defined on the sets of distinct
shingles, so a second signature gives every distinct shingle the weight one; without it, copies
that repeat a line more or less often would rarely meet. Documents that agree in all registers
of a band meet in a bucket, and the exact similarity decides about each link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.llm.components import components
from convoflow.llm.shingles import groups, mixed, shingles, split_words
from convoflow.llm.storage import staged
from convoflow.operators.sequence import sized

SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 16, 4
REGISTERS = BANDS * BAND_REGISTERS

# Members of large buckets are compared in blocks of about this many, which bounds a task.
BLOCK_MEMBERS = 500
# Counters that all shingles share when the rare ones are told from the frequent ones.
COUNTERS = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of every distinct shingle of each text, and a hash of each text's word sequence."""
    words = split_words(texts)
    first, hashes = shingles(words)
    text = words.text[first] if len(first) else first
    place = np.arange(len(first)) - np.searchsorted(text, text)
    sequence = np.zeros(len(texts), dtype=np.uint64)
    np.add.at(sequence, text, mixed(hashes + place.astype(np.uint64) * _STEP))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text))), sequence


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signature of each of ``n`` texts; texts without shingles keep zeros."""
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, dtype=np.uint64)
    arrival, draw = np.zeros(len(text)), shingle.copy()
    while len(text):
        draw = mixed(draw + _STEP)
        arrival = arrival - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        at = text * registers + (mixed(draw ^ _STEP) % np.uint64(registers)).astype(np.int64)
        better = arrival < earliest[at]
        np.minimum.at(earliest, at[better], arrival[better])
        won = better & (arrival == earliest[at])
        winner[at[won]] = shingle[won]
        going = arrival < earliest.reshape(n, registers).max(axis=1)[text]
        text, shingle, weight, arrival, draw = text[going], shingle[going], weight[going], arrival[going], draw[going]
    return winner.reshape(n, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature."""
    bands = np.zeros((len(signature), BANDS), dtype=np.uint64)
    for k in range(BAND_REGISTERS):
        bands = mixed(bands + signature[:, k::BAND_REGISTERS] + _STEP)
    return mixed(bands + np.arange(BANDS, dtype=np.uint64) * _STEP).view(np.int64)


def _scanned(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the word sequence, the number of distinct shingles and the band keys of every text that has a word."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                text, shingle, count, sequence = distinct_shingles(texts)
                has, size = np.unique(text, return_counts=True)
                bands = band_keys(signatures(text, shingle, np.ones(len(text)), len(texts)))[has]
                # Both signatures are equal where no shingle repeats.
                again = np.isin(text, text[count > 1])
                counted = band_keys(signatures(text[again], shingle[again], count[again], len(texts)))[has]
                repeats = np.isin(has, text[again])
                keep = np.ones((len(has), 2 * BANDS), dtype=bool)
                keep[:, BANDS:] = repeats[:, None]
                ends = np.append(0, np.cumsum(keep.sum(axis=1))).astype(np.int32)
                keys = pa.ListArray.from_arrays(ends, np.hstack((bands, counted))[keep])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)).take(pa.array(has)), pa.array(sequence.view(np.int64)[has]), pa.array(size), keys], ["doc_id", "words", "size", "bands"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, words long, size long, bands array<long>")


def with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the texts of ``doc_id`` and ``other_id``; only texts that some pair needs are moved."""
    texts = documents.select("doc_id", "text")
    own = texts.join(sized(pairs.select("doc_id").distinct(), 500_000), "doc_id", "left_semi")
    other = texts.join(sized(pairs.select(F.col("other_id").alias("doc_id")).distinct(), 500_000), "doc_id", "left_semi")
    other = other.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    return pairs.join(own, "doc_id").join(other, "other_id")


def jaccard(left: list[str], right: list[str]) -> np.ndarray:
    """Exact Jaccard similarity of the five-word shingle sets of each pair of texts."""
    sets = []
    for texts in (left, right):
        text, shingle, _, _ = distinct_shingles(texts)
        sets.append((text, mixed(shingle + text.astype(np.uint64) * _STEP)))
    (a, keys), (b, others) = sets
    both = np.bincount(a[np.isin(keys, others)], minlength=len(left))
    return both / np.maximum(np.bincount(a, minlength=len(left)) + np.bincount(b, minlength=len(left)) - both, 1)


def verified(pairs: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (doc_id, other_id) whose whole texts reach ``similarity``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def compare(batches):
        for batch in batches:
            for first, left, right in groups(batch.column(2), batch.column(3)):
                alike = jaccard(left, right) >= similarity
                yield batch.slice(first, len(left)).select([0, 1]).filter(pa.array(alike))

    return with_texts(pairs, documents).select("doc_id", "other_id", "text", "other_text").mapInArrow(compare, f"doc_id {kind}, other_id {kind}")


def _alike_sizes(similarity: float):
    """Whether two sets of ``size`` and ``other_size`` shingles can be that similar at all."""
    return F.least("size", "other_size") / F.greatest("size", "other_size") >= similarity


def _rare_shingles(documents: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every document, as buckets: doc_id, size, bucket and place.

    All shingles are put in one order, by a shared counter of how often they occur, then by hash.
    ``place`` counts from 0 in this order. The first shingle that two sets share has all others they
    share behind it, so it must come early in both if they are to reach the similarity; no document
    needs more than its first fifth (at 0.8). This holds for any order. With rare shingles first,
    documents that share a frequent passage but have enough of their own don't meet.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def tally(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, texts in groups(batch.column(1)):
                total += np.bincount(distinct_shingles(texts)[1] % np.uint64(COUNTERS), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["counter", "n"])

    documents = documents.select("doc_id", "text")
    counted = documents.mapInArrow(tally, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, dtype=np.int64)
    often[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    often = documents.sparkSession.sparkContext.broadcast(often)

    def first(batches):
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                text, shingle, _, _ = distinct_shingles(texts)
                order = np.lexsort((shingle, often.value[shingle % np.uint64(COUNTERS)], text))
                text, shingle = text[order], shingle[order]
                size = np.bincount(text, minlength=len(texts))[text]
                place = np.arange(len(text)) - np.searchsorted(text, text)
                larger = size - np.ceil(similarity * size - 1e-9)
                keep = np.flatnonzero(place <= larger)
                columns = [batch.column(0).slice(start, len(texts)).take(pa.array(text[keep])), pa.array(size[keep]), pa.array(shingle[keep].view(np.int64)), pa.array(place[keep])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "bucket", "place"])

    return documents.mapInArrow(first, f"doc_id {kind}, size long, bucket long, place long")


def _undecided(met: DataFrame, classes: DataFrame) -> DataFrame:
    """The members (doc_id, bucket, size, place) of buckets that hold several classes.

    Adds each member's class_id, the bucket's number of members (mates) and of pairs across classes.
    """
    met = met.select("doc_id", "bucket", "size", "place").join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    counts = met.groupBy("bucket", "class_id").agg(F.count("*").cast("double").alias("n")).groupBy("bucket")
    across = counts.agg(F.sum("n").alias("mates"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return staged(met.join(across.where("pairs > 0"), "bucket"), "members")


def _led(members: DataFrame, leads, similarity: float) -> DataFrame:
    """Pairs of a member for which ``leads`` holds and a bucket mate of another class."""
    blocks = F.ceil(F.col("mates") / BLOCK_MEMBERS).cast("int")
    mates = members.select("bucket", F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"), "doc_id", "size", "place", "class_id", leads.alias("leads"))
    leaders = members.where(leads).select(
        "bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("doc_id").alias("other_id"), F.col("size").alias("other_size"), F.col("place").alias("other_place"), F.col("class_id").alias("other_class")
    )
    met = mates.join(leaders, ["bucket", "block"]).where("class_id != other_class and (not leads or doc_id > other_id)")
    shared = F.ceil((F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6)
    met = met.where(F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= shared)
    return met.where(_alike_sizes(similarity)).select("doc_id", "other_id").distinct()


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document id: doc_id and class_id, the smallest id of its group of near duplicates.

    Groups are connected through links of at least ``similarity`` (Jaccard of five-word
    shingles, case and punctuation ignored; a text of fewer words is one shingle). Texts with
    equal words are linked without comparison. Null texts and texts without words stay alone.
    Repeated ids count once. Other columns are ignored.

    In a bucket every document is first compared with one leader, the one that shares most
    buckets with others: of an original and its edited copies this is the original, which is
    closer to each copy than the copies are to each other. Members of buckets that then still
    hold several classes are put in new buckets, one for each of their rarest shingles, in which
    any two documents alike enough must meet. There each is compared with every mate of another
    class that the place of their common shingle allows to be alike enough.
    """
    scanned = staged(_scanned(documents), "signatures")
    same = scanned.groupBy("words").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    firsts = scanned.join(same, "words")
    copies = firsts.where("n > 1 and doc_id != first_id").select("doc_id", F.col("first_id").alias("other_id"))
    met = firsts.where("doc_id = first_id").select("doc_id", "size", F.explode("bands").alias("bucket")).distinct()
    shared = met.join(met.groupBy("bucket").agg(F.count("*").alias("mates")).where("mates > 1"), "bucket")
    shared = staged(shared, "buckets")
    central = shared.groupBy("doc_id").agg(F.sum("mates").alias("weight"))
    weighed = shared.join(central, "doc_id")
    leaders = weighed.groupBy("bucket").agg(F.max_by(F.struct("doc_id", "size"), F.struct("weight", -F.col("doc_id"))).alias("leader"))
    leaders = leaders.select("bucket", F.col("leader.doc_id").alias("other_id"), F.col("leader.size").alias("other_size"))
    led = staged(shared.join(leaders, "bucket").where("doc_id != other_id"), "led")
    pairs = led.where(_alike_sizes(similarity)).select("doc_id", "other_id").distinct()
    links = verified(staged(pairs, "candidates"), documents, similarity).union(copies)
    classes = components(links.toDF("a", "b")).toDF("doc_id", "class_id")
    open_ids = _undecided(led.withColumn("place", F.lit(0)), classes).select("doc_id").distinct()
    rare = _rare_shingles(documents.join(sized(open_ids), "doc_id", "left_semi"), similarity)
    members = _undecided(rare.distinct(), classes)
    # Where many are left, one of ``every`` documents leads first, by a hash of its id, and then all others.
    left = (members.agg(F.sum(F.col("pairs") / F.col("mates"))).first()[0] or 0) / max(scanned.count(), 1)
    for every in [1 << math.ceil(math.log2(left)), 1] if left > 1 else [1] if left else []:
        leads = F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0
        links = verified(staged(_led(members, leads, similarity), "candidates"), documents, similarity)
        classes = components(classes.union(links).toDF("a", "b")).toDF("doc_id", "class_id")
        if every > 1:
            members = _undecided(members.where(~leads), classes)
    return documents.select("doc_id").distinct().join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
