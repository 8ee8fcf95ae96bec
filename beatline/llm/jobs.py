"""Corpus jobs over a data folder, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import archives, exact_copies, fingerprints, languages, licenses, mixing, near_lines, phrases, ranked_search, repeated_spans, set_join, toxicity
from beatline.llm.byte_pairs import Tokenizer
from beatline.llm.text import stored


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = _table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document_sizes")
    mixed = mixing.mix_copies(sized, F.col("size"))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    pages = _table(spark, folder, "pages")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = archives.write_archives(pages, archives.archive_folder(pages), now)
    return archives.read_archives(written, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its group of exact copies."""
    return exact_copies.mark_copies(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that came earlier in the corpus."""
    cleaned = near_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "lines.*")


def encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests.

    ``ranks`` is the vocabulary's rank file; by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = Tokenizer(docs, ranks or default_ranks()).encode_and_decode(docs).select("doc_id", "tokens.*")
    return coded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word runs."""
    return set_join.similar_documents(_table(spark, folder, "documents"), n=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", languages.held_out())
    model = languages.learn_languages(docs.where(~F.col("held_out")))
    return languages.identify_languages(docs, model).select("doc_id", "held_out", "language.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that an earlier one has."""
    left = repeated_spans.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited text and of the next document."""
    return fingerprints.compare_with_successors(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents")).select("doc_id", "source", "licenses")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that has seen the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", toxicity.held_out())
    labels = _table(spark, folder, "labels").where(~toxicity.held_out())
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).select("doc_id", "held_out", "toxicity.score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))


def sql_text(name: str) -> str:
    """The DuckDB statement stored beside these jobs as ``<name>.sql``."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
