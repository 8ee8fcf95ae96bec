"""Readers for tuning-trial logs: parameter files, report lines and hand-kept CSV exports.

Report lines and exports are typed by name, never by position, and values
that do not parse become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.columns import nan_to_null

CONFIG_FIELDS = (("hidden_size", "bigint"), ("dropout", "double"), ("output_size", "bigint"),
                 ("num_blocks", "bigint"), ("num_heads", "bigint"), ("num_layers", "bigint"))

CONFIG_TYPE = T.StructType([T.StructField(n, T.LongType() if t == "bigint" else T.DoubleType()) for n, t in CONFIG_FIELDS])

# Report line schema as the tuner writes it (one JSON object per line).
REPORT_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("trial_dir", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("checkpoint_dir_name", T.StringType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("training_iteration", T.IntegerType()),
    T.StructField("trial_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time_this_iter_s", T.DoubleType()),
    T.StructField("time_total_s", T.DoubleType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("node_ip", T.StringType()),
    T.StructField("config", CONFIG_TYPE),
    T.StructField("time_since_restore", T.DoubleType()),
    T.StructField("iterations_since_restore", T.IntegerType()),
])

PARAMS_SCHEMA = T.StructType([
    T.StructField("trial_dir", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("hidden_size", T.LongType()),
    T.StructField("num_blocks", T.LongType()),
    T.StructField("num_heads", T.LongType()),
    T.StructField("num_layers", T.LongType()),
    T.StructField("output_size", T.LongType()),
])

_WALL = r"^(\d{4})-(\d{2})-(\d{2})_(\d{2})-(\d{2})-(\d{2})$"


def wall_time(text: Column) -> Column:
    """``yyyy-MM-dd_HH-mm-ss`` as a zone-less TIMESTAMP_NTZ; anything else gives null."""
    parts = [F.regexp_extract(text, _WALL, i).cast("int") for i in range(1, 7)]
    ok = text.rlike(_WALL)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def trial_id_of_dir(trial_dir: Column) -> Column:
    """Second underscore-separated field of a trial folder name, kept as text."""
    return F.split(trial_dir, "_").getItem(1)


def _parse_double(text: Column) -> Column:
    return F.when(F.trim(text) != "", text.try_cast("double"))


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def typed_reports(reports: DataFrame) -> DataFrame:
    """Report lines as one flat typed table (the trial named by experiment and trial id)."""
    cfg = [F.col(f"config.{n}").cast(t).alias(n) for n, t in CONFIG_FIELDS]
    return reports.select(
        "experiment", F.col("trial_id").cast("string").alias("trial_id"), "training_iteration",
        nan_to_null(F.col("loss")).alias("loss"), nan_to_null(F.col("recall")).alias("recall"),
        nan_to_null(F.col("accuracy")).alias("accuracy"),
        F.timestamp_seconds(F.col("timestamp")).alias("reported_at"),
        wall_time(F.col("date")).alias("local_time"),
        "time_total_s", "pid",
        (F.col("iterations_since_restore") < F.col("training_iteration")).alias("restored"),
        *cfg,
    )


def typed_exports(exports: DataFrame) -> DataFrame:
    """Text-only CSV export rows as typed trial rows, whatever columns each layout has."""
    def num(name, kind):
        text = _col_or_null(exports, name)
        if kind == "double":
            return nan_to_null(_parse_double(text))
        return F.when(F.trim(text) != "", text.try_cast(kind))

    done = _col_or_null(exports, "done")
    seconds = F.when(F.trim(_col_or_null(exports, "timestamp")) != "", _col_or_null(exports, "timestamp").try_cast("bigint"))
    tag = _col_or_null(exports, "experiment_tag")
    return exports.select(
        _col_or_null(exports, "export_file").alias("export_file"),
        tag.alias("experiment_tag"),
        F.substring_index(tag, "_", 1).try_cast("int").alias("trial_n"),
        num("loss", "double").alias("loss"),
        num("recall", "double").alias("recall"),
        num("accuracy", "double").alias("accuracy"),
        num("time_total_s", "double").alias("time_total_s"),
        F.timestamp_seconds(seconds).alias("reported_at"),
        F.when(done == "True", F.lit(True)).when(done == "False", F.lit(False)).alias("done"),
        num("training_iteration", "int").alias("training_iteration"),
        num("pid", "int").alias("pid"),
        wall_time(_col_or_null(exports, "date")).alias("started"),
        *[num(f"config_{n}", t).alias(n) for n, t in CONFIG_FIELDS],
    )


def raw_export_metric(exports: DataFrame, name: str) -> Column:
    """An export metric as DOUBLE with NaN kept (for comparisons with the logs)."""
    return _parse_double(_col_or_null(exports, name))


def read_trial_log_files(spark, root: str, file_name: str = "result.json") -> DataFrame:
    """Report lines from a tuner's log folders: ``<root>/<experiment>/<trial_dir>/result.json``.

    Each file holds JSON lines; the experiment and trial folder come from the
    file's path (``_metadata.file_path``), and the declared schema keeps
    trial ids as text.
    """
    body = T.StructType([f for f in REPORT_SCHEMA.fields if f.name not in ("experiment", "trial_dir")])
    lines = (spark.read.schema(body).option("recursiveFileLookup", "true").option("pathGlobFilter", file_name)
             .json(root).select("*", "_metadata.file_path"))
    parts = F.split(F.col("file_path"), "/")
    n = F.size(parts)
    return lines.select(
        F.element_at(parts, n - 2).alias("experiment"), F.element_at(parts, n - 1).alias("trial_dir"),
        *[c for c in body.fieldNames()]).select(*REPORT_SCHEMA.fieldNames())


def read_trial_param_files(spark, root: str, file_name: str = "params.json") -> DataFrame:
    """Parameter files (one multi-line JSON object per trial folder) as parameter rows."""
    body = T.StructType([f for f in PARAMS_SCHEMA.fields if f.name not in ("experiment", "trial_dir")])
    rows = (spark.read.schema(body).option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", file_name).json(root).select("*", "_metadata.file_path"))
    parts = F.split(F.col("file_path"), "/")
    n = F.size(parts)
    return rows.select(F.element_at(parts, n - 1).alias("trial_dir"), F.element_at(parts, n - 2).alias("experiment"),
                       *body.fieldNames()).select(*PARAMS_SCHEMA.fieldNames())


EXPORT_REPORT_COLUMNS = ("loss", "recall", "accuracy", "timestamp", "checkpoint_dir_name", "done", "training_iteration",
                         "date", "time_this_iter_s", "time_total_s", "pid", "hostname", "node_ip", "time_since_restore",
                         "iterations_since_restore")


def flatten_for_export(df: DataFrame) -> DataFrame:
    """Report columns as text in export order, then the tag and one ``config_<name>`` column per parameter."""
    def text(c):
        if c not in df.columns:
            return F.lit(None).cast("string").alias(c)
        col = F.col(c)
        kind = df.schema[c].dataType
        if isinstance(kind, T.BooleanType):
            return F.when(col, F.lit("True")).when(~col, F.lit("False")).alias(c)
        if isinstance(kind, T.DoubleType):
            return F.when(F.isnan(col), F.lit("nan")).otherwise(col.cast("string")).alias(c)
        return col.cast("string").alias(c)

    cfg = [F.col(f"config.{n}").cast("string").alias(f"config_{n}") for n, _ in CONFIG_FIELDS]
    tag = F.col("experiment_tag") if "experiment_tag" in df.columns else F.lit(None).cast("string")
    return df.select(*[text(c) for c in EXPORT_REPORT_COLUMNS], tag.alias("experiment_tag"), *cfg)


def write_trials(df: DataFrame, path: str) -> None:
    """Write a flat CSV export with a header; the folder must not exist yet."""
    flatten_for_export(df).write.mode("errorifexists").option("header", "true").csv(path)


def read_export_folder(spark, path: str, export_file: str) -> DataFrame:
    """A CSV export read back as text columns with its file name, ready for ``typed_exports``."""
    text = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return text.withColumn("export_file", F.lit(export_file))
