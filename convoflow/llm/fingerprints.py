"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A document is the set of its words with their counts as weights. For a word t of weight w,
two gamma variables r, c and a uniform b are derived from the word's hash. The sample
y = exp(r (floor(ln w / r + b) - b)) is the same for all weights within a step, and the word
with the least a = c / (y exp(r)) is drawn; two documents draw the same (word, step) with
the probability of their generalised Jaccard similarity. Words are dealt into bins by their
hash and each bin draws once, so every word is sampled once and not once per register. A
frequent word is first cut into slices of a small weight with bins of their own, which leaves
the similarity as it is and lets every bin stand for about the same weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoflow.operators.sequence import sized

BINS = 128
SLICE = 2
# Documents in one bucket of consecutive ids, if the ids are spread evenly, and buckets in one partition.
BUCKET_ROWS, PARTITION_BUCKETS = 200, 12


def words(text: Column) -> Column:
    """The lower-case words of ``text``; punctuation belongs to no word."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _uniform(word: Column, seed: int) -> Column:
    """A number in (0, 1) from the word's hash."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(seed)), 11).cast("double") + 0.5) * F.lit(2.0**-53)


def drawn(word: Column, weight: Column) -> Column:
    """Priority and identity of a weighted word's sample as one long: the least of a bin is its draw."""
    r = -F.log(_uniform(word, 1) * _uniform(word, 2))
    c = -F.log(_uniform(word, 3) * _uniform(word, 4))
    b = _uniform(word, 5)
    step = F.floor(F.log(weight) / r + b)
    priority = F.log(c) - r * (step - b) - r
    # 31 bits of the priority, shifted into a positive range, then 16 bits that name word and step.
    order = F.greatest(F.lit(0.0), F.least((priority + 40.0) * F.lit(2.0**24), F.lit(2.0**31 - 1))).cast("long")
    return F.shiftleft(order, 16).bitwiseOR(F.xxhash64(word, step).bitwiseAND(F.lit(0xFFFF)))


def fingerprints(texts: DataFrame, keys: list[str], bins: int = BINS) -> DataFrame:
    """``keys`` and ``draws`` of every row with a word in ``text``: an array with a number per bin.

    A bin without a word is null. ``keys`` must tell rows apart. Rows that are already
    partitioned by some of the keys are not moved again.
    """
    counted = texts.select(*keys, F.explode(words(F.col("text"))).alias("word")).where("word != ''")
    hashed = counted.select(*keys, F.xxhash64("word").alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {SLICE}")))
    sliced = hashed.select(*keys, "word", "n", slices.alias("k")).select(
        *keys, F.xxhash64("word", "k").alias("word"), F.least(F.lit(SLICE), F.col("n") - F.col("k") * SLICE).cast("double").alias("weight")
    )
    bin_ = F.pmod(F.xxhash64("word", F.lit(0)), F.lit(bins)).cast("int").alias("bin")
    least = sliced.select(*keys, bin_, drawn(F.col("word"), F.col("weight")).alias("draw")).groupBy(*keys, "bin").agg(F.min("draw").alias("draw"))
    drawn_ = F.struct("bin", F.col("draw").bitwiseAND(F.lit(0xFFFF)).cast("int").alias("draw"))
    found = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(drawn_)).alias("found"))
    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda k: F.col("found")[k]).alias("draws"))


def written(draws: Column, bins: int = BINS) -> Column:
    """Draws as text: four hexadecimal digits per bin, dots for a bin without a word."""
    digits = F.transform(draws, lambda d: F.coalesce(F.lower(F.lpad(F.hex(d), 4, "0")), F.lit("....")))
    return F.coalesce(F.array_join(digits, ""), F.lit("." * 4 * bins))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal draws among the bins that either text uses: estimates the similarity.

    Null draws stand for a text without words; two of those are alike (1).
    """
    pairs = F.zip_with(left, right, lambda a, b: F.when(a == b, 1).when(a.isNotNull() | b.isNotNull(), 0))
    used = F.filter(pairs, lambda x: x.isNotNull())
    share = F.size(F.filter(used, lambda x: x == 1)) / F.size(used)
    return F.when(left.isNull() & right.isNull(), 1.0).when(left.isNull() | right.isNull(), 0.0).otherwise(share)


def edited_fingerprints(documents: DataFrame, bins: int = BINS) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced.

    The replacement is as long a beginning of the next document's text (by doc_id; the first
    follows the last), or all of it. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness with the edited text and with the
    next document). Null text counts as empty. ``doc_id`` must be a unique integer; other
    columns are ignored. An empty table gives an empty result.

    Texts are moved once, to buckets of consecutive ids. The first document of a bucket also
    visits the bucket before, where the last one needs it.
    """
    ids = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low, high, count = ids["low"] or 0, ids["high"] or 0, max(1, -(-ids["n"] // BUCKET_ROWS))
    width = (high - low) // count + 1
    # as decimals, since ids at both ends of their range are further apart than a long can hold
    bucket = F.expr(f"cast((cast(doc_id AS decimal(20, 0)) - ({low})) div {width} AS int)")
    firsts = documents.groupBy(bucket.alias("bucket")).agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("bucket")  # as many rows as buckets
    before = F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(Window.partitionBy()))
    guests = firsts.select("doc_id", before.alias("visits"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bucket.alias("own")).join(sized(guests), "doc_id", "left")
    places = F.array_compact(F.array(F.struct(F.col("own").alias("bucket"), F.lit(0).alias("guest")), F.when(F.col("visits").isNotNull(), F.struct(F.col("visits").alias("bucket"), F.lit(1).alias("guest")))))
    rows = rows.select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.bucket", "at.guest")
    # Small enough to count its words in memory. The filter drops nothing: with it, both uses below share this one move.
    rows = rows.where("bucket is not null and doc_id is not null").repartition(max(2, count // PARTITION_BUCKETS), "bucket")
    following = Window.partitionBy("bucket").orderBy("guest", "doc_id")
    n_chars = F.length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next", F.lit(1), cut))
    keys = ["bucket", "guest", "doc_id"]
    rows = rows.withColumn("next", F.coalesce(F.lead("text").over(following), F.lit(""))).select(*keys, "text", edited.alias("edited"))
    both = F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    draws = fingerprints(rows.select(*keys, both.alias("v")).select(*keys, "v.version", "v.text"), [*keys, "version"], bins)
    draws = draws.groupBy(*keys).agg(*[F.first(F.when(F.col("version") == v, F.col("draws")), ignorenulls=True).alias(name) for v, name in enumerate(("own", "changed"))])
    facts = rows.select(*keys, F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"))
    out = facts.join(draws, keys, "left").withColumn("next", F.lead("own").over(following)).where("guest = 0")
    return out.select(
        "doc_id", "n_chars", "edited_sha256",
        written(F.col("own"), bins).alias("fingerprint"), written(F.col("changed"), bins).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
