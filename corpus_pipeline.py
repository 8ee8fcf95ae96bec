"""Prepare a document table for training a language model.

Five stages, each written as Parquet and read again by the next one:

1. language identification: documents without a recognisable language go
2. lines that came earlier in the corpus go
3. of each group of near duplicates the document with the smallest key stays
4. sources are mixed to their target weights; a document may be taken several times
5. texts are encoded as token ids, and these decoded again
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import languages, mixing, near_lines, set_join
from beatline.llm.byte_pairs import Tokenizer
from beatline.llm.jobs import default_ranks
from beatline.llm.text import spare_name, stored

#: A language less likely than this is not recognised.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language."""
    model = languages.learn_languages(docs)
    found = spare_name(docs, "language")
    scored = languages.identify_languages(docs, model, out=found)
    return scored.where((F.col(found)["lang_pred"] != languages.UNKNOWN)
                        & (F.col(found)["score"] >= LEAST_SCORE)).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that came earlier; those left without any text go."""
    lines = spare_name(docs, "lines")
    cleaned = near_lines.drop_repeated_lines(docs, out=lines)
    left = cleaned.where((F.trim("text") != "") | (F.col(lines)["n_removed"] == 0))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return set_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix, each as often as it is taken."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids and the digest of the text they decode to, with its source and language.

    Written here, like the other stages: the encoder then gets few texts at once, and nobody who reads the result encodes again.
    """
    coded = Tokenizer(docs, default_ranks()).encode_and_decode(docs.select("doc_id", "source", "lang", "text"))
    return stored(coded.select("doc_id", "source", "lang", F.floor(F.octet_length("tokens.token_ids") / 4).alias("n_tokens"),
                               "tokens.token_ids", F.sha2("tokens.decoded", 256).alias("decoded_sha256")), "tokens")


STAGES = [
    ("language identification", identify_language),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
