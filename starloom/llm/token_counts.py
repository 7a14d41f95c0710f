"""Token counts of whole documents without making their ids."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pretokens import piece_counts

MAX_TOKENS = 4096


def with_token_count(docs: DataFrame, model_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens that the sentencepiece model at ``model_file`` gives each text.

    Pieces are counted once per distinct pre-token and summed by each
    document's pre-tokens. NULL and empty texts have none. The file must lie
    at the same path on every machine.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counts(model_file)
        return pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None,
                          max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of each row of ``documents``, and whether it exceeds ``max_tokens``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_token_count(docs, model_file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"))
