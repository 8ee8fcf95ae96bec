"""Jobs over tuning-trial logs and their hand-kept exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators import trials as ops
from beatline.session import fresh_dir, job_dir
from beatline.sources.beats import read_table, table_path
from beatline.sources.store import VersionedTable, source_key
from beatline.sources.trials import (PARAMS_SCHEMA, REPORT_SCHEMA, raw_export_metric, read_export_folder,
                                     typed_exports, typed_reports, write_trials)

FINAL_SCHEMA = "experiment string, trial_id string, last struct<training_iteration:int,timestamp:bigint," \
               "time_total_s:double,loss:double,recall:double,accuracy:double>"


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Report lines read with their declared schema."""
    return spark.read.schema(REPORT_SCHEMA).parquet(table_path(root, "trial_reports"))


def parameter_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PARAMS_SCHEMA).parquet(table_path(root, "trial_params"))


def read_trial_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every report line as a flat typed row; the trial id stays text."""
    return typed_reports(report_lines(spark, root))


def read_trials(spark: SparkSession, root: str) -> DataFrame:
    """Every export row typed, whatever layout its file has."""
    return typed_exports(read_table(spark, root, "trial_exports"))


def last_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.last_reports(report_lines(spark, root)).drop("last")


def trial_store(spark: SparkSession, root: str, store: str | None = None) -> VersionedTable:
    return VersionedTable(spark, store or job_dir(spark, "trial_store", source_key(root)))


def ingest_trial_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the final reports into the trial store and return the trial table.

    The store keeps each trial's winning report; merging new lines takes the
    larger one, so re-running after more lines arrive, or after a stop
    midway, yields the same table. Trials without any report are written to
    a ``never_reported`` table next to the store.
    """
    table = trial_store(spark, root, store)
    incoming = ops.last_reports(report_lines(spark, root))
    current = table.read(spark.createDataFrame([], FINAL_SCHEMA).schema)
    version = table.commit(ops.merge_final(current, incoming))
    finals = table.read(spark.createDataFrame([], FINAL_SCHEMA).schema, at_most=version)
    trials = ops.trial_table(parameter_rows(spark, root), finals)
    never = trials.where(~F.col("reported")).select("experiment", "trial_id", "trial_dir")
    VersionedTable(spark, table.path + "_never_reported").commit(never, version)
    return trials


def trial_table(spark: SparkSession, root: str) -> DataFrame:
    """The trial table computed straight from the logs, without a store."""
    return ops.trial_table(parameter_rows(spark, root), ops.last_reports(report_lines(spark, root)))


def best_trials(spark: SparkSession, root: str, metric: str = "recall", mode: str = "max", k: int = 1) -> DataFrame:
    return ops.best_trials(trial_table(spark, root), metric, mode, k)


def prune_trials(spark: SparkSession, root: str, metric: str = "recall", mode: str = "max", grace: int = 1,
                 factor: int = 3, max_t: int = 5) -> DataFrame:
    return ops.prune_decisions(report_lines(spark, root), metric, mode, grace, factor, max_t)


def prune_trials_min_loss(spark: SparkSession, root: str, grace: int = 1, factor: int = 3,
                          max_t: int = 5) -> DataFrame:
    """Successive-halving decisions for sweeps that minimise loss.

    A report is stopped when its loss is above the cutoff, the loss that
    ``1/factor`` of the earlier reports at the rung beat; the rule is
    ``prune_trials`` on the negated loss, with the cutoff given in loss units.
    """
    return ops.prune_decisions(report_lines(spark, root), "loss", "min", grace, factor, max_t)


def merge_trials(spark: SparkSession, root: str) -> DataFrame:
    return ops.merge_exports(read_trials(spark, root))


def trial_points(spark: SparkSession, root: str) -> DataFrame:
    """Hidden size, block count and recall of each export row, the axes of a response plot."""
    typed = read_trials(spark, root)
    return typed.select("experiment_tag", F.col("hidden_size").cast("double").alias("x"),
                        F.col("num_blocks").cast("double").alias("y"), F.col("recall").cast("double").alias("z"))


def analyse_trial_surface(spark: SparkSession, root: str, n: int = 250, levels: int = 20) -> DataFrame:
    """Recall surface over hidden size and block count, banded for a contour view.

    Exact repeated export rows count once before points are averaged.
    """
    raw = read_table(spark, root, "trial_exports").dropDuplicates()
    typed = typed_exports(raw)
    points = typed.select(F.col("hidden_size").cast("double").alias("x"), F.col("num_blocks").cast("double").alias("y"),
                          F.col("recall").cast("double").alias("z"))
    return ops.response_surface(points, n, levels)


def reconcile_exports(spark: SparkSession, root: str) -> DataFrame:
    """Flag each export row as matching its raw log line, differing, or without a trial.

    Metrics are compared as written (NaN kept, both NaN equal); parameters
    only where both sides have a value.
    """
    raw = read_table(spark, root, "trial_exports")
    ts = F.when(F.trim(F.col("timestamp")) != "", F.col("timestamp").try_cast("bigint"))
    pid = F.when(F.trim(F.col("pid")) != "", F.col("pid").try_cast("int"))
    exports = raw.select(
        "export_file", "experiment_tag", ts.alias("_ts"), pid.alias("_pid"),
        raw_export_metric(raw, "loss").alias("_loss"), raw_export_metric(raw, "recall").alias("_recall"),
        raw_export_metric(raw, "accuracy").alias("_accuracy"),
        *[_param_expr(raw, p) for p in ops.PARAMS])
    checked = ops.reconcile(exports, report_lines(spark, root))
    return checked.select("export_file", "experiment_tag", F.col("_ts").alias("timestamp"), F.col("_pid").alias("pid"),
                          "experiment", "trial_id", "status")


def _param_expr(raw: DataFrame, name: str):
    kind = "double" if name == "dropout" else "bigint"
    text = F.col(f"config_{name}") if f"config_{name}" in raw.columns else F.lit(None).cast("string")
    return F.when(F.trim(text) != "", text.try_cast(kind)).alias(name)


def export_trials(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every trial's final report line as a flat CSV export and read it back typed.

    The final line of each trial (highest iteration, then latest timestamp,
    then largest total time) is written with its configuration flattened to
    ``config_<name>`` columns and a tag built from the trial folder, the
    layout of hand-kept exports; reading the folder back gives the typed rows
    of ``read_trials``.
    """
    lines = report_lines(spark, root).dropDuplicates()
    rank = F.row_number().over(Window.partitionBy("experiment", "trial_id").orderBy(
        F.col("training_iteration").desc(), F.col("timestamp").desc(), F.col("time_total_s").desc()))
    final = lines.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r")
    tagged = final.withColumn("experiment_tag", F.regexp_extract("trial_dir", r"^train_[^_]+_(.*)_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}$", 1))
    path = out_dir or fresh_dir(spark, "exports")
    write_trials(tagged, path)
    return typed_exports(read_export_folder(spark, path, "results_export.csv"))
