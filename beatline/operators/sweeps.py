"""What a finished sweep teaches: trials worth their time, and the effect of each parameter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import nan_to_null
from beatline.operators.running import mean_ranks, running
from beatline.operators.trials import PARAMS


def efficient_trials(trials: DataFrame, value: str = "recall", cost: str = "time_total_s",
                     by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Trials that no other trial of the sweep matches in ``value`` at a lower ``cost``, or beats at the same.

    Trials without either number are left out; equal trials stay or go
    together. The best value of each cost is compared with the best of all
    lower costs, so trials are never compared in pairs.
    """
    by = list(by)
    usable = trials.where(nan_to_null(F.col(value)).isNotNull() & nan_to_null(F.col(cost)).isNotNull())
    best = running(usable.groupBy(*by, cost).agg(F.max(value).alias("best")), by, cost, maxima=["best"])
    front = best.where(F.col("best_before").isNull() | (F.col("best") > F.col("best_before")))
    return usable.join(front.select(*by, cost, F.col("best").alias(value)), [*by, cost, value], "left_semi")


def parameter_effects(trials: DataFrame, params: Sequence[str] = PARAMS, value: str = "recall") -> DataFrame:
    """Range, winning setting and rank correlation with ``value`` of every parameter, per sweep.

    A trial counts for a parameter that it sets to a number. The correlation
    is that of mean ranks; it is null where either side never changes.
    """
    by = ["experiment", "param"]
    settings = F.explode(F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).cast("double").alias("setting"))
                                   for p in params]))
    rows = trials.select("experiment", "trial_id", nan_to_null(F.col(value)).alias("value"), settings.alias("s")) \
        .select("experiment", "trial_id", "value", "s.*").where(nan_to_null(F.col("setting")).isNotNull())
    scored = F.col("value").isNotNull()
    summary = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trials"), F.count("value").alias("scored"),
        F.min("setting").alias("low"), F.max("setting").alias("high"),
        F.min(F.when(scored, F.struct((-F.col("value")).alias("v"), "trial_id", "setting"))).alias("best"))
    ranked = mean_ranks(mean_ranks(rows.where(scored), by, "setting", "x"), by, "value", "y")
    changes = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's own correlation is an error, not null, where a side never changes.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    effects = ranked.groupBy(*by).agg(F.when(changes, correlation).alias("correlation"))
    return summary.join(effects, by, "left").select(
        *by, "trials", "scored", "low", "high", F.col("best.setting").alias("best_value"), "correlation")
