"""Totals and ranks over everything earlier in a group's order, however large the group.

A plain window reads each group in one task, which fails for a run or sweep
that holds a large share of all rows. Here Spark sorts all groups together
into ranges of about equal size, each task works within its range, and only
one row per group and range carries the totals of the earlier ranges on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.session import spark_conf_int


def running(df: DataFrame, by: Sequence[str], key: str, sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_all`` for each column of ``sums`` and ``maxima``.

    ``_before`` covers the rows of the same group with a smaller ``key`` (0 or
    null where there are none), ``_all`` the whole group. A group must hold
    each key once, and ``by`` must not be null. The sorted rows are
    checkpointed, since their ranges must stay as they are for both passes.
    """
    by = list(by)
    parts = spark_conf_int(df.sparkSession, "spark.sql.shuffle.partitions", 200)
    ranged = df.repartitionByRange(parts, *by, key).withColumn("_range", F.spark_partition_id()).checkpoint()
    folds = {c: F.sum for c in sums} | {c: F.max for c in maxima}
    within = Window.partitionBy("_range", *by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    edges = ranged.groupBy("_range", *by).agg(*[fold(c).alias(c) for c, fold in folds.items()]).select(
        "_range", *by, *[fold(c).over(earlier).alias(f"_{c}_earlier") for c, fold in folds.items()],
        *[fold(c).over(whole).alias(f"{c}_all") for c, fold in folds.items()])
    here = ranged.select("*", *[fold(c).over(within).alias(f"_{c}_here") for c, fold in folds.items()])
    joined = here.join(edges, ["_range", *by])
    zero = F.lit(0)
    before = {c: F.coalesce(f"_{c}_here", zero) + F.coalesce(f"_{c}_earlier", zero) for c in sums} \
        | {c: F.greatest(f"_{c}_here", f"_{c}_earlier") for c in maxima}
    return joined.select(*df.columns, *[col.alias(f"{c}_before") for c, col in before.items()],
                         *[f"{c}_all" for c in folds])


def mean_ranks(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add each row's rank by ``value`` within its group, from 1; equal values share their mean rank."""
    ties = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    rank = F.col("_ties_before") + (F.col("_ties") + 1) / 2
    ranked = running(ties, by, value, sums=["_ties"]).select(*by, value, rank.alias(out))
    return df.join(ranked, [*by, value])
