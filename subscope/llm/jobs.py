"""Jobs of (spark, folder) over the tables documents, labels, pages and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.bpe import encode_documents
from subscope.llm.collocations import collocations
from subscope.llm.decontamination import find_leaks
from subscope.llm.frames import read_table
from subscope.llm.html_text import extract_main_text
from subscope.llm.language_id import fit_languages, identify_languages
from subscope.llm.lm_score import score_documents
from subscope.llm.near_duplicates import near_duplicates
from subscope.llm.passages import repeated_passages
from subscope.llm.quality import judge_quality
from subscope.llm.secrets import BASE_KINDS, find_secrets, reported
from subscope.llm.toxicity import find_toxicity, fit_toxicity


TOKENIZER = "word_bpe_49k.json"
# The probability from which a document is called toxic.
TOXIC_FROM = 0.7


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, per document."""
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_path(), spelled=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, edited copies included."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, and which copies to remove."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, quality and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents")).withColumn("secrets", reported())
    label = "transform({0}, s -> concat_ws(':', s.kind, s.start, s.end))"
    base = f"filter(secrets, s -> s.ord < {BASE_KINDS})"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as long)"
    return found.select(
        "doc_id", *(F.expr(count.format(kind)).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.concat_ws(",", F.expr(label.format(base))), 256).alias("base_sha256"),
        F.concat_ws(",", F.expr(label.format("secrets"))).alias("spans"),
        F.expr("cast(size(filter(secrets, s -> not s.shared)) as long)").alias("n_live"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How probably each document is toxic, learned from the labels of two thirds of them, and where."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = find_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
