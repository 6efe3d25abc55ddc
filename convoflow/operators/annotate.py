"""Model calls over tables: text embeddings and language-model annotation.

Both work on distinct texts only, so a text asked a thousand times is sent to
the model once, and both run on executors over Arrow batches. The model is a
picklable factory called once per Python worker; the default embedder is a
hashed character n-gram vector computed by MLlib stages in the JVM.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, NGram, Normalizer, SQLTransformer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

HASHED_DIMS = 64
HASHED_MODEL = "hashed-ngram-64"


def hashed_embedding(texts: DataFrame, text_col: str = "text", dims: int = HASHED_DIMS) -> DataFrame:
    """Add ``vec``: L2-normalised hashed character 1-3-gram counts (array<float>)."""
    chars = SQLTransformer(
        statement=f"SELECT *, filter(split(coalesce(`{text_col}`, ''), ''), c -> c != '') AS _chars FROM __THIS__"
    )
    g2 = NGram(n=2, inputCol="_chars", outputCol="_g2")
    g3 = NGram(n=3, inputCol="_chars", outputCol="_g3")
    merge = SQLTransformer(statement="SELECT *, concat(_chars, _g2, _g3) AS _grams FROM __THIS__")
    tf = HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=dims)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    model = Pipeline(stages=[chars, g2, g3, merge, tf, norm]).fit(texts.limit(0))
    out = model.transform(texts)
    return out.withColumn("vec", vector_to_array("_vec", "float32")).drop("_chars", "_g2", "_g3", "_grams", "_tf", "_vec")


def model_embedding(texts: DataFrame, make_encoder: Callable, dims: int, text_col: str = "text", batch_size: int = 64) -> DataFrame:
    """Add ``vec`` from a user's encoder: ``make_encoder()`` returns ``f(np.ndarray[str]) -> (n, dims)``.

    The factory runs once per Python worker; texts arrive in Arrow batches.
    """

    def factory():
        encode = make_encoder()

        def predict(batch: np.ndarray) -> np.ndarray:
            return np.asarray(encode(batch), dtype=np.float32)

        return predict

    embed = predict_batch_udf(factory, return_type=ArrayType(FloatType()), batch_size=batch_size, input_tensor_shapes=None)
    return texts.withColumn("vec", embed(F.coalesce(F.col(text_col), F.lit(""))))


ANNOTATION = StructType(
    [
        StructField("text", StringType(), True),
        StructField("response", StringType(), True),
        StructField("error", StringType(), True),
    ]
)


def annotate_texts(texts: DataFrame, make_client: Callable, prompt: Callable[[str], str] | None = None) -> DataFrame:
    """(text, response, error) for every distinct text, calling a language model per text.

    ``make_client()`` returns ``ask(prompt) -> reply``; it runs once per
    Python worker. An exception of one call is recorded in ``error`` and does
    not fail the task.
    """
    prompt = prompt or (lambda t: t)

    def run(batches):
        ask = make_client()
        for pdf in batches:
            responses, errors = [], []
            for t in pdf["text"]:
                try:
                    responses.append(ask(prompt(t)))
                    errors.append(None)
                except Exception as exc:  # a failed call is data, not a task failure
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"text": pdf["text"], "response": responses, "error": errors})

    return texts.select("text").where(F.col("text").isNotNull()).distinct().mapInPandas(run, ANNOTATION)


STOCK_GUIDELINE = (
    "다음 질문이 특정 종목에 대한 질문이면 '종목', 아니면 '종목 x'라고만 답하세요.\n질문: {query}"
)


def offline_stock_client():
    """A deterministic stand-in client for runs without a model endpoint.

    It answers the stock-labelling prompt from surface cues only: a six-digit
    code or a market code in the question means a stock question.
    """
    import re

    cue = re.compile(r"(?<![0-9])[0-9]{6}(?![0-9])|\((?:KR|kr):[0-9]+\)")

    def ask(p: str) -> str:
        question = p.split("질문:", 1)[-1]
        return "종목" if cue.search(question) else "종목 x"

    return ask


def token_counts(text: F.Column, make_tokenizer: Callable) -> F.Column:
    """Tokens per text from a user's tokenizer: ``make_tokenizer()`` returns ``f(str) -> list``.

    An iterator Arrow UDF: the tokenizer is built once per Python worker and
    applied to whole batches. Null text gives null.
    """
    from pyspark.sql.types import IntegerType

    @F.pandas_udf(IntegerType())
    def _count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenize = make_tokenizer()
        for s in batches:
            yield pd.Series([None if t is None else len(tokenize(t)) for t in s], dtype="Int32")

    return _count(text)
