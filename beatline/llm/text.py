"""Column expressions and table helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.session import fresh_dir

#: A word is a run of characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def content(text: Column) -> Column:
    """The text, with null as empty."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; every other character stays as it is.

    ``lower`` does exactly this to text that is all ASCII, and much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def unit_draw(*keys: Column | str | int) -> Column:
    """A repeatable draw in [0, 1) with 53 bits that depends only on the keys."""
    columns = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Whole rows in a column ``row``, and the given columns: a join then meets no other names of ``docs``."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpacked(rows: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``docs`` again, with the results at their end or in place of columns with their names."""
    fields = [results.pop(c).alias(c) if c in results else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.select(*fields, *[c.alias(n) for n, c in results.items()])


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, after as many underscores as it takes to differ from every column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Narrow rows that may be sent to every task.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """The table, marked for broadcast if counting proves it small; larger ones are joined by shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


#: Rows that a Python step gets at once. Texts are long: Spark's default of 10,000 takes 100 MB and more per worker.
BATCH_ROWS = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write the rows to a new table in the shared folder and read them back.

    Later steps start from the files, so a lost executor costs only the tasks it ran.
    """
    spark = df.sparkSession
    path, usual = fresh_dir(spark, "corpus", name), spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, BATCH_ROWS)
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_BATCH, usual)
    return spark.read.schema(df.schema).parquet(path)
