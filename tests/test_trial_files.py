"""Raw tuner log folders and CSV exports round-trip through the readers and writers."""

import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from beatline.plans import trials
from beatline.session import fresh_dir
from beatline.sources.trials import (read_export_folder, read_trial_log_files, read_trial_param_files, typed_exports,
                                     write_trials)
from tests.support import assert_same_rows


def _json_value(v):
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if hasattr(v, "asDict"):
        return v.asDict()
    return v


def test_log_folders_round_trip(spark, odd_root):
    table = trials.report_lines(spark, odd_root)
    folder = tempfile.mkdtemp(prefix="beatline-logs-")
    for row in table.collect():
        d = row.asDict()
        trial_folder = os.path.join(folder, d.pop("experiment"), d.pop("trial_dir"))
        os.makedirs(trial_folder, exist_ok=True)
        with open(os.path.join(trial_folder, "result.json"), "a") as fh:
            fh.write(json.dumps({k: _json_value(v) for k, v in d.items()}) + "\n")
    back = read_trial_log_files(spark, folder)
    assert back.columns == table.columns
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_param_files(spark, small_root):
    params = trials.parameter_rows(spark, small_root)
    folder = tempfile.mkdtemp(prefix="beatline-params-")
    for row in params.collect():
        d = row.asDict()
        trial_folder = os.path.join(folder, d.pop("experiment"), d.pop("trial_dir"))
        os.makedirs(trial_folder, exist_ok=True)
        with open(os.path.join(trial_folder, "params.json"), "w") as fh:
            json.dump({k: v for k, v in d.items() if v is not None}, fh, indent=2)
    back = read_trial_param_files(spark, folder)
    assert back.exceptAll(params).count() == 0 and params.exceptAll(back).count() == 0


def test_export_writer_round_trip(spark, root):
    typed = trials.read_trials(spark, root)
    raw = spark.read.parquet(os.path.join(root, "trial_exports.parquet"))
    lines = raw.select(*[F.col(c) for c in raw.columns if not c.startswith("config_") and c != "export_file"])
    # Rebuild typed report columns and the config struct from the export's own text.
    rebuilt = typed_exports(raw).select(
        "loss", "recall", "accuracy", F.col("reported_at").cast("long").alias("timestamp"), "done",
        "training_iteration", "time_total_s", "pid", F.lit(None).cast("string").alias("date"), "experiment_tag",
        F.struct(*[F.col(n) for n in ("hidden_size", "dropout", "output_size", "num_blocks", "num_heads",
                                      "num_layers")]).alias("config"))
    path = fresh_dir(spark, "test-exports")
    write_trials(rebuilt, path)
    back = typed_exports(read_export_folder(spark, path, "x.csv")).drop("export_file", "started")
    expected = typed.drop("export_file", "started")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert lines.count() == back.count()


def test_export_trials_job(spark, root):
    from beatline.plans import sql_text
    assert_same_rows(trials.export_trials(spark, root), sql_text("export_trials"), root)
