"""Streaming versions of the trial, run-metric and beat validation jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatline.operators import runs as run_ops
from beatline.operators import trials as trial_ops
from beatline.operators.validation import with_status
from beatline.plans.runs import HISTORY_SCHEMA, metric_store
from beatline.plans.trials import FINAL_SCHEMA
from beatline.session import job_dir
from beatline.sources.beats import dataset, signal_column, table_path
from beatline.sources.store import BucketedTable, VersionedTable, source_key
from beatline.sources.trials import PARAMS_SCHEMA, REPORT_SCHEMA


#: Files that a micro-batch takes at most; fewer batches mean fewer merges into the stored tables.
FILES_PER_BATCH = 64


def landed_files(folder: str, table: str) -> str:
    """Path pattern of a table: one file, files named ``<table>*.parquet``, or folders of part files."""
    return f"{folder}/{table}*.parquet"


def file_stream(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """The files of a table as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(landed_files(folder, table)))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress is saved in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_dir(spark: SparkSession, folder: str, name: str, store: str | None = None) -> str:
    return store or job_dir(spark, "streams", source_key(folder), name)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def stream_trial_reports(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Keep each trial's final report current while report lines arrive.

    A streaming aggregation keeps the largest final-report struct per trial
    in the state store; each micro-batch's updated trials are merged into the
    trial table by the same ``max`` rule. The result joins the parameter table.
    """
    base = stream_dir(spark, folder, "trial_reports", store)
    table = VersionedTable(spark, f"{base}/finals")
    schema = _schema(spark, FINAL_SCHEMA)
    finals = (file_stream(spark, folder, "trial_reports", REPORT_SCHEMA)
              .groupBy("experiment", "trial_id").agg(F.max(trial_ops.final_report_struct()).alias("last")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = table.read(schema, at_most=batch_id)
        table.commit(trial_ops.merge_final(current, batch), batch_id + 1)

    run_until_caught_up(finals, merge, f"{base}/checkpoint", output_mode="update")
    params = spark.read.schema(PARAMS_SCHEMA).parquet(table_path(folder, "trial_params"))
    trials = trial_ops.trial_table(params, table.read(schema))
    return trials.select("experiment", "trial_id", "training_iteration", "loss", "recall", "accuracy", "reported_at",
                         "reported")


LINE_COLUMNS = ("experiment", "trial_id", "training_iteration", "timestamp", "recall", "loss", "accuracy")
LINES_SCHEMA = ("experiment string, trial_id string, training_iteration int, timestamp bigint, recall double, "
                "loss double, accuracy double")


def stream_prune_decisions(spark: SparkSession, folder: str, store: str | None = None, grace: int = 1,
                           factor: int = 3, max_t: int = 5) -> DataFrame:
    """Stop-or-continue decisions, revised as reports arrive, by timestamp order not arrival order.

    Each micro-batch adds its rung reports to the report table, and the
    decisions of the (experiment, rung) groups it touched are recomputed from
    all their reports, so a late report still compares only with reports
    stamped before it and revises the later ones.
    """
    base = stream_dir(spark, folder, "prune_decisions", store)
    lines_table = VersionedTable(spark, f"{base}/lines")
    decisions = VersionedTable(spark, f"{base}/decisions")
    levels = trial_ops.rungs(grace, factor, max_t)
    decision_schema = _schema(spark, "experiment string, trial_id string, iteration int, metric double, "
                                     "cutoff double, stopped boolean, reason string")
    lines_schema = _schema(spark, LINES_SCHEMA)
    stream = file_stream(spark, folder, "trial_reports", REPORT_SCHEMA).where(
        F.col("training_iteration").isin(levels) | (F.col("training_iteration") >= max_t)).select(*LINE_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = lines_table.read(lines_schema, at_most=batch_id)
        merged = trial_ops.rung_reports(known.unionByName(batch.select(*LINE_COLUMNS)))
        lines_table.commit(merged, batch_id + 1)
        lines = lines_table.read(lines_schema, at_most=batch_id + 1)
        touched = batch.select("experiment", F.col("training_iteration").alias("iteration")).distinct()
        fresh = trial_ops.prune_decisions(
            lines.join(touched.withColumnRenamed("iteration", "training_iteration"), ["experiment", "training_iteration"],
                       "left_semi"), grace=grace, factor=factor, max_t=max_t)
        kept = decisions.read(decision_schema, at_most=batch_id).join(touched, ["experiment", "iteration"], "left_anti")
        decisions.commit(kept.unionByName(fresh), batch_id + 1)

    run_until_caught_up(stream, apply, f"{base}/checkpoint")
    return decisions.read(decision_schema)


def stream_best_so_far(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each sweep's best recall so far, per distinct report line, as lines arrive.

    A late line can raise the best of lines stamped after it, so each batch
    recomputes the leaderboard of the sweeps it touched.
    """
    base = stream_dir(spark, folder, "best_so_far", store)
    lines_table = VersionedTable(spark, f"{base}/lines")
    board = VersionedTable(spark, f"{base}/board")
    board_schema = _schema(spark, "experiment string, trial_id string, training_iteration int, reported_at timestamp, "
                                  "best_recall double, best_trial_id string")
    stream = file_stream(spark, folder, "trial_reports", REPORT_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = lines_table.read(REPORT_SCHEMA, at_most=batch_id)
        lines_table.commit(known.unionByName(batch).dropDuplicates(), batch_id + 1)
        lines = lines_table.read(REPORT_SCHEMA, at_most=batch_id + 1)
        touched = batch.select("experiment").distinct()
        fresh = trial_ops.best_so_far(lines.join(touched, "experiment", "left_semi"))
        kept = board.read(board_schema, at_most=batch_id).join(touched, "experiment", "left_anti")
        board.commit(kept.unionByName(fresh), batch_id + 1)

    run_until_caught_up(stream, apply, f"{base}/checkpoint")
    return board.read(board_schema)


def landed_schema(spark: SparkSession, folder: str, table: str) -> StructType:
    """Schema of the files of a table already landed in ``folder``."""
    return spark.read.parquet(landed_files(folder, table)).schema


def _metric_schema(spark: SparkSession, folder: str) -> StructType:
    return landed_schema(spark, folder, "run_metrics")


def stream_run_metrics(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert arriving metric rows into the run store; the latest logged value of a step wins."""
    base = stream_dir(spark, folder, "run_metrics", store)
    history = metric_store(spark, base)
    stream = file_stream(spark, folder, "run_metrics", _metric_schema(spark, folder))

    def apply(batch: DataFrame, batch_id: int) -> None:
        history.upsert(batch, run_ops.merge_history, HISTORY_SCHEMA, batch_id + 1)

    run_until_caught_up(stream, apply, f"{base}/checkpoint")
    runs = spark.read.parquet(landed_files(folder, "runs"))
    return run_ops.with_experiment(history.read(HISTORY_SCHEMA), runs)


def stream_loss_curve(spark: SparkSession, folder: str, store: str | None = None, every: int = 2000) -> DataFrame:
    """Block-mean loss curves kept current; only blocks touched by a batch are recomputed."""
    base = stream_dir(spark, folder, "loss_curve", store)
    history = BucketedTable(spark, f"{base}/batch_loss", ["run_id"])
    curve = VersionedTable(spark, f"{base}/curve")
    curve_schema = _schema(spark, "run_id string, block bigint, n bigint, loss double, first_step bigint, "
                                  "last_step bigint")
    stream = file_stream(spark, folder, "run_metrics", _metric_schema(spark, folder)).where(
        F.col("key") == run_ops.BATCH_LOSS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        history.upsert(batch, run_ops.merge_history, HISTORY_SCHEMA, batch_id + 1)
        stored = history.read(HISTORY_SCHEMA, at_most=batch_id + 1)
        block = F.floor(F.col("step") / F.lit(every)).cast("bigint")
        touched = batch.select("run_id", block.alias("block")).distinct()
        fresh = run_ops.loss_curve(stored.withColumn("block", block).join(touched, ["run_id", "block"], "left_semi")
                                   .drop("block"), every)
        kept = curve.read(curve_schema, at_most=batch_id).join(touched, ["run_id", "block"], "left_anti")
        curve.commit(kept.unionByName(fresh), batch_id + 1)

    run_until_caught_up(stream, apply, f"{base}/checkpoint")
    return curve.read(curve_schema)


def stream_validate_beats(spark: SparkSession, folder: str, name: str = "arrhythmia",
                          store: str | None = None) -> DataFrame:
    """Validate beat rows as files land: clean beats and the quarantine are appended per batch.

    A beat already passed in an earlier batch (same id and split) is a
    repeat, so the keys of clean beats seen so far are checked for every batch.
    """
    ds = dataset(name)
    base = stream_dir(spark, folder, f"validate_{name}", store)
    clean_log = VersionedTable(spark, f"{base}/clean")
    quarantine_log = VersionedTable(spark, f"{base}/quarantine")
    streams = []
    for split, table in (("train", ds.train), ("test", ds.test)):
        schema = landed_schema(spark, folder, table)
        raw = file_stream(spark, folder, table, schema)
        streams.append(raw.select("beat_id", "record_id", F.lit(split).alias("split"),
                                  signal_column(raw).alias("signal"), F.col("target").alias("raw_target")))
    rows = streams[0].unionByName(streams[1])
    row_schema = _schema(spark, "beat_id bigint, record_id bigint, split string, signal array<float>, "
                                "raw_target double, status string, bad_position int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = with_status(batch, ds.n_classes)
        seen = clean_log.read_all(row_schema, at_most=batch_id).select("beat_id", "split")
        seen_before = staged.join(seen.withColumn("_seen", F.lit(True)), ["beat_id", "split"], "left")
        marked = seen_before.withColumn(
            "status", F.when((F.col("status") == "ok") & F.col("_seen").isNotNull(), F.lit("repeat"))
            .otherwise(F.col("status"))).drop("_seen").select(*row_schema.fieldNames())
        marked = marked.withColumn("raw_target", F.col("raw_target").cast("double"))
        clean_log.commit(marked.where(F.col("status") == "ok"), batch_id + 1)
        quarantine_log.commit(marked.where(F.col("status") != "ok"), batch_id + 1)

    run_until_caught_up(rows, apply, f"{base}/checkpoint")
    out = clean_log.read_all(row_schema).unionByName(quarantine_log.read_all(row_schema))
    return out.select("beat_id", "split", "status", "bad_position")
