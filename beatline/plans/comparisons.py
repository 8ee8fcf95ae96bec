"""Jobs that compare training runs with each other, and the trials of a sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators import comparisons, sweeps
from beatline.operators.trials import PARAMS
from beatline.plans.evaluation import labelled_rows
from beatline.plans.trials import trial_table
from beatline.sources.beats import read_table


def screening_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the score threshold that catches 95 % of abnormal beats, and what it costs in false alarms."""
    return comparisons.screening_threshold(read_table(spark, root, "scored_beats"))


def compare_run_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Whether one run really beats another: every two runs on the test beats both have scored."""
    return comparisons.compare_run_pairs(labelled_rows(spark, root))


def average_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each run's precision, recall and F1 weighted by class size, and of the abnormal class in two-class runs."""
    return comparisons.average_scores(labelled_rows(spark, root))


def efficient_trials(spark: SparkSession, root: str) -> DataFrame:
    """The trials worth their training time: no other trial of the sweep reaches their recall in less."""
    kept = sweeps.efficient_trials(trial_table(spark, root))
    return kept.select("experiment", "trial_id", "recall", "time_total_s", *PARAMS)


def parameter_effects(spark: SparkSession, root: str) -> DataFrame:
    """For each sweep, the tried range of every parameter, the winning value and how recall follows it."""
    return sweeps.parameter_effects(trial_table(spark, root))
