"""Prepares a corpus of documents for training, one written stage after the other.

Each stage takes the documents its predecessor kept; the last one returns their
tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.bpe import encode_documents
from subscope.llm.decontamination import drop_contaminated
from subscope.llm.frames import read_table, written
from subscope.llm.jobs import tokenizer_path
from subscope.llm.near_duplicates import drop_near_duplicates
from subscope.llm.quality import drop_low_quality
from subscope.llm.secrets import mask_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject.  Short texts are no fault here."""
    return drop_low_quality(docs, min_words=1)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed, and their number."""
    return encode_documents(docs, tokenizer_path()).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents, writing each one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
