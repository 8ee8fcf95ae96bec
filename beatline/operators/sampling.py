"""Exact, repeatable sampling, splitting and batching.

All of these need a *global* position of each row under some order. An
unpartitioned ``row_number()`` would pull every row into one task, so
positions are computed in three distributed steps:

1. cut the order key into range buckets (uniform draws: ``floor(u * B)``;
   other keys: approximate quantile boundaries, a few hundred numbers);
2. count rows per (group, bucket) -- a tiny table -- and turn the counts
   into per-bucket offsets with a window over the buckets of each group;
3. number rows inside each (group, bucket) and add the offset.

Buckets are monotone in the order key, so the result equals a single global
``row_number`` while no task ever holds more than about one bucket. A large
group (say one run holding a third of all rows) is spread over all buckets.
Randomness comes from ``uniform(seed, key)``, so results do not depend on
partitioning or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import uniform

DEFAULT_BUCKETS = 64


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return DEFAULT_BUCKETS


def _range_bucket(df: DataFrame, key: str, buckets: int) -> Column:
    """Bucket index that never decreases as ``key`` grows."""
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.select(F.col(key).cast("double").alias("k")).where(F.col("k").isNotNull())
                        .approxQuantile("k", probs, 0.001)))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    k = F.col(key).cast("double")
    return F.when(k.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, lambda b: b < k)))


def positions(df: DataFrame, order: Sequence[Column | str], bucket: Column,
              by: Sequence[str] = (), out: str = "pos") -> DataFrame:
    """Add ``out`` (0-based position in ``by`` group under ``order``) and ``group_rows``.

    ``bucket`` must be non-decreasing in ``order``.
    """
    by = list(by)
    keyed = df.withColumn("_bucket", bucket.cast("int"))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w_prev = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_cnt").over(w_prev), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(w_all).alias("group_rows"))
    local = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order)) - 1
    return (keyed.withColumn("_local", local)
            .join(offsets, [*by, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def ordered_positions(df: DataFrame, key: str, extra_order: Sequence[str] = (), by: Sequence[str] = (),
                      buckets: int | None = None, out: str = "pos") -> DataFrame:
    """Positions ordered by a numeric ``key`` (then ``extra_order``)."""
    nb = _bucket_count(df, buckets)
    return positions(df, [F.col(key), *[F.col(c) for c in extra_order]], _range_bucket(df, key, nb), by, out)


def shuffled_positions(df: DataFrame, seed: str | int, key: str = "beat_id", by: Sequence[str] = (),
                       buckets: int | None = None, out: str = "pos", salt: str = "order") -> DataFrame:
    """Positions in a seeded uniform random order (ties broken by ``key``)."""
    nb = _bucket_count(df, buckets)
    u = uniform(f"{seed}:{salt}", F.col(key))
    drawn = df.withColumn("_u", u)
    return positions(drawn, [F.col("_u"), F.col(key)], F.floor(F.col("_u") * nb), by, out).drop("_u")


def sample_exact(df: DataFrame, fraction: float, seed: str | int, key: str = "beat_id",
                 buckets: int | None = None) -> DataFrame:
    """Exactly ``floor(fraction * n)`` distinct rows, every subset equally likely.

    Only the keys are put in order. That gives the last key of the sample, and the rows
    themselves, however wide, are then filtered where they lie.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    ranked = shuffled_positions(df.select(key), seed, key, buckets=buckets, salt="sample")
    drawn = uniform(f"{seed}:sample", F.col(key))
    kept = ranked.where(F.col("pos") < F.floor(F.lit(fraction) * F.col("group_rows")))
    last = kept.groupBy(F.struct(drawn, key).alias("at")).agg(F.count(F.lit(1)).alias("copies")).agg(
        F.max_by("copies", "at"), F.max("at")).first()
    if last[1] is None:
        return df.limit(0)
    copies, (draw, at) = last
    draw, same = F.lit(draw), F.col(key) == F.lit(at)
    below = df.where((drawn < draw) | ((drawn == draw) & (F.col(key) < F.lit(at))))
    # Copies of the last key may be in the sample only in part.
    return below.unionByName(df.where(same).limit(copies))


def split_exact(df: DataFrame, fraction: float, seed: str | int, key: str = "beat_id",
                first: str = "train", second: str = "valid", buckets: int | None = None) -> DataFrame:
    """Label every row ``first`` (exactly ``floor(fraction * n)`` rows) or ``second``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    ranked = shuffled_positions(df, seed, key, buckets=buckets, salt="split")
    part = F.when(F.col("pos") < F.floor(F.lit(fraction) * F.col("group_rows")), F.lit(first)).otherwise(F.lit(second))
    return ranked.withColumn("part", part).drop("pos", "group_rows")


def deal_groups(df: DataFrame, group: str, folds: int = 5, seed: str | int = 0, buckets: int | None = None) -> DataFrame:
    """``group, n, fold``: whole groups of rows dealt into folds of nearly equal size.

    Groups are dealt in turn, the largest first and equal ones in seeded order. The sizes of two folds
    then differ by at most the largest group, and no fold is empty: with fewer groups than ``folds``,
    each group is a fold. A null group is a group like any other.
    """
    if folds < 1:
        raise ValueError("there must be at least one fold")
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    # The draw lies in [0, 1) and sizes are whole, so it only orders groups of equal size.
    turn = F.coalesce(uniform(f"{seed}:deal", F.col(group)), F.lit(0.0)) - F.col("n")
    dealt = ordered_positions(sizes.withColumn("_turn", turn), "_turn", [group], buckets=buckets, out="_place")
    return dealt.select(group, "n", (F.col("_place") % F.least(F.lit(folds), F.col("group_rows"))).cast("int").alias("fold"))


def assign_batches(df: DataFrame, size: int = 32, shuffle: bool = False, epoch: int = 0, seed: str | int = 0,
                   drop_last: bool = False, key: str = "beat_id", by: Sequence[str] = (),
                   extra_order: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Number rows into mini-batches: ``batch_id = rank div size``, ``pos = rank mod size``.

    Without ``shuffle`` rows go in ``key`` order; with it, in a seeded uniform
    order drawn afresh for every epoch. The last batch may be short; with
    ``drop_last`` its rows are left out.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    if shuffle:
        ranked = shuffled_positions(df, seed, key, by, buckets, out="_rank", salt=f"epoch:{epoch}")
    else:
        ranked = ordered_positions(df, key, extra_order, by, buckets, out="_rank")
    out = (ranked.withColumn("batch_id", F.floor(F.col("_rank") / size).cast("bigint"))
           .withColumn("pos", (F.col("_rank") % size).cast("int")))
    if drop_last:
        out = out.where(F.col("_rank") < F.floor(F.col("group_rows") / size) * size)
    return out.withColumn("batches", F.ceil(F.col("group_rows") / size).cast("bigint")).drop("_rank", "group_rows")


def limit_steps(batched: DataFrame, epochs: int = 5, divisor: int = 5) -> DataFrame:
    """Cap each epoch at ``floor(B / divisor)`` batches; keep ``epochs`` such epochs.

    ``batched`` carries ``batch_id`` and ``batches`` (B) from ``assign_batches``.
    """
    steps = F.floor(F.col("batches") / divisor)
    kept = batched.where((steps > 0) & (F.col("batch_id") < F.lit(epochs) * steps))
    return kept.select("*", (F.col("batch_id") / steps).cast("int").alias("epoch"),
                       (F.col("batch_id") % steps).cast("int").alias("step"))


def exact_size(n: int, fraction: float) -> int:
    return int(math.floor(fraction * n))
