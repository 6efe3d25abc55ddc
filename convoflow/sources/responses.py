"""The feed's answers as received: whole response bodies, split into records in arrival order.

A good answer has status 200 and a body that is exactly one JSON array. Every other answer is a
failed request; it says nothing about its window, while an empty array says that there was nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoflow.schemas import FEED_FIELDS, REQUIRED_KEYS

# Of repeated keys in one object the last counts, as with common JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _array_body(body: Column) -> tuple[Column, Column]:
    """A body as a variant, and whether it is one array with nothing but white space around it.

    The parser stops after one value whatever follows. So the body is parsed as the first element of
    an array whose second is the body's own hash, which nothing inside the body can stand for.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == F.md5(body)
    return pair, F.coalesce(whole & F.schema_of_variant(F.variant_get(pair, "$[0]", "variant")).startswith("ARRAY"), F.lit(False))


def split_answers(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Elements of all good answers, and the failed requests with a reason.

    An element has its answer's id and tenant, its position from 0 and ``element`` (a variant).
    Reasons: no_answer, http_status, empty_body, not_json (also a body that was cut off) and
    not_array (such as an error object).
    """
    responses.sparkSession.conf.set(REPEATED_KEYS, "true")
    blank = ~F.coalesce(F.col("body").rlike(r"[^\x20\t\r\n]"), F.lit(False))
    parsed, is_array = _array_body(F.col("body"))
    reason = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_status")
        .when(blank, "empty_body")
        .when(~is_array, F.when(F.try_parse_json("body").isNull() | parsed.isNull(), "not_json").otherwise("not_array"))
    )
    good = responses.where((F.col("status") == 200) & ~blank).select("*", parsed.alias("parsed")).where(is_array)
    elements = F.variant_get("parsed", "$[0]", "array<variant>")
    records = good.select("response_id", "tenant", "from_utc", "to_utc", "requested_at", F.posexplode(elements).alias("pos", "element"))
    failed = responses.select("response_id", "tenant", "from_utc", "to_utc", "requested_at", "status", reason.alias("reason")).where("reason IS NOT NULL")
    return records, failed


def typed_records(elements: DataFrame) -> DataFrame:
    """The fields of every element as text, with the required keys that it lacks.

    Text keeps its white space; numbers and nested values are written as JSON. An element that is
    no object has null in ``missing`` and in all fields.
    """
    is_record = F.schema_of_variant("element").startswith("OBJECT")
    lacking = F.filter(F.array(*[F.when(F.variant_get("element", f"$.{k}", "variant").isNull(), k) for k in REQUIRED_KEYS]), lambda k: k.isNotNull())
    fields = [F.variant_get("element", f"$.{k}", "string").alias(k) for k in FEED_FIELDS]
    return elements.select("response_id", "pos", "tenant", is_record.alias("is_record"), F.when(is_record, lacking).alias("missing"), *fields)
