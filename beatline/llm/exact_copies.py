"""Exact copies of whole texts, found without bringing a large group of copies to one task.

Copies are combined three times, each time by digest and full content: inside the task that reads
them, then among the tasks that share a salt, then across salts. What crosses the network is one row
per content and task at most, so thousands or billions of copies cost no more than a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import content, lower_ascii, packed, stored, unpacked


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One row per content: ``text_sha256``, ``keep_id`` (the largest key) and ``group_size``.

    Texts are equal when they are identical after lower-casing A to Z; a null text counts as empty.
    Two contents with one digest would be a SHA-256 collision; the job then fails instead of merging them.
    """
    folded = docs.select(F.col(key).alias("id"), lower_ascii(content(F.col(text))).alias("content"))
    winners = (folded
               .groupBy(F.sha2(F.col("content"), 256).alias("text_sha256"),
                        (F.spark_partition_id() % salts).alias("salt"), "content")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    # At most one row per content and salt is left, so the digest alone may deal them out.
    whole = (winners.repartition(F.col("text_sha256")).groupBy("text_sha256", "content")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
    collision = F.raise_error(F.concat(F.lit("two texts share the SHA-256 digest "), F.col("text_sha256")))
    return (whole.groupBy("text_sha256")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"), F.count(F.lit(1)).alias("n"))
            .select("text_sha256", "keep_id",
                    F.when(F.col("n") == 1, F.col("group_size")).otherwise(collision.cast("long")).alias("group_size")))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the document with the largest key stays. Rows that repeat the winning key with the
    same text are one document and all stay; a null key stays only in a group without any other key.
    An empty table gives an empty result; other columns are not read.
    """
    groups = stored(copy_groups(docs, key, text, salts).where("group_size > 1"), "copy_groups")
    ids = docs.select(F.col(key).alias("id"),
                      F.sha2(lower_ascii(content(F.col(text))), 256).alias("text_sha256"))
    joined = ids.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(F.col("id").alias(key), keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """The documents that stay, with all their columns."""
    groups = stored(copy_groups(docs, key, text, salts).where("group_size > 1"), "copy_groups")
    rows = packed(docs, id=F.col(key), digest=F.sha2(lower_ascii(content(F.col(text))), 256))
    lost = (F.col("digest") == F.col("text_sha256")) & ~F.col("id").eqNullSafe(F.col("keep_id"))
    return unpacked(rows.join(groups, lost, "left_anti"), docs)
