"""The corpus pipeline as a whole: odd rows, an empty table, and columns named like those of its steps."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from beatline.llm.text import stored
from beatline.session import fresh_dir

CLASHING = ("language", "lines", "mix", "turn", "col", "row", "_id")


def test_stages_keep_the_columns_of_the_documents(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns, name
        assert docs.count() > 0, name
    changed = [~F.col(c).eqNullSafe(F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string"))) for c in CLASHING]
    assert docs.where(F.exists(F.array(*changed), lambda c: c)).count() == 0
    coded = corpus_pipeline.encode(spark, docs, "")
    assert coded.join(docs.select("doc_id", F.sha2("text", 256).alias("decoded_sha256")), ["doc_id", "decoded_sha256"], "left_anti").count() == 0


def test_an_empty_table_gives_an_empty_corpus(spark, odd_root):
    folder = fresh_dir(spark, "test-corpus")
    spark.read.parquet(os.path.join(odd_root, "documents.parquet")).where("false").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_tokens_are_written_once(spark):
    docs = spark.createDataFrame([(1, "web", "en", "two words"), (2, None, None, None)], "doc_id long, source string, lang string, text string")
    coded = corpus_pipeline.encode(spark, docs, "")
    assert "PythonUDF" not in coded._jdf.queryExecution().optimizedPlan().toString()
    assert {r.doc_id: r.n_tokens > 0 for r in coded.collect()} == {1: True, 2: False}
