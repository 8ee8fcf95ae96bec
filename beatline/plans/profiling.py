"""First-look profiles of a beat dataset and confusion reports of fixed linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.columns import exact_label
from beatline.operators import metrics
from beatline.operators.balance import class_counts, class_shares
from beatline.operators.scoring import linear_heads, score_linear
from beatline.sources.beats import SAMPLES, assemble_signal, clean_beats, dataset, read_table, table_path, valid_beats


def explore_dataset(spark: SparkSession, root: str, name: str = "arrhythmia") -> DataFrame:
    """Rows per split and class with class shares; every row counts, a null label is its own group.

    Only the label column is read from the files.
    """
    ds = dataset(name)
    parts = []
    for split, table in (("train", ds.train), ("test", ds.test)):
        labels = read_table(spark, root, table).select(F.lit(split).alias("split"), exact_label(F.col("target")).alias("target"))
        parts.append(labels)
    counts = class_counts(parts[0].unionByName(parts[1]), by=["split"])
    shares = class_shares(counts, by=["split"])
    return shares.select("split", "target", F.col("n").cast("bigint").alias("n"),
                         F.col("group_rows").cast("bigint").alias("split_rows"), "share")


def score_test_beats(spark: SparkSession, root: str, name: str = "arrhythmia", valid_only: bool = False) -> DataFrame:
    """Score a dataset's test beats with every stored head of matching shape.

    Copies of a beat score identically, so the scoring runs on the raw rows
    (a narrow projection) and the distinct is taken afterwards on the small
    scored rows instead of shuffling full signals.
    """
    ds = dataset(name)
    raw = read_table(spark, root, ds.test)
    if valid_only:
        raw = valid_beats(raw, ds.n_classes)
    beats = assemble_signal(raw, exact=False)
    heads = linear_heads(read_table(spark, root, "model_weights"), classes=ds.n_classes, features=SAMPLES)
    scored = score_linear(beats, heads, keep=("beat_id", "target"))
    return scored.dropDuplicates(["model_id", "beat_id"])


def score_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """Every test beat of both datasets scored by each stored linear head of its class count."""
    parts = [score_test_beats(spark, root, name).select("model_id", "beat_id", "logits", "prediction")
             for name in ("arrhythmia", "ptb")]
    return parts[0].unionByName(parts[1])


def confusion_report(spark: SparkSession, root: str, name: str = "arrhythmia") -> DataFrame:
    """For each fixed linear model and true class: where the test predictions go.

    Valid distinct test beats are scored by every stored head with one output
    per class; the dense confusion counts and their row shares follow.
    """
    scored = score_test_beats(spark, root, name, valid_only=True)
    counts = metrics.confusion_counts(scored, ["model_id"])
    return metrics.confusion_shares(counts, ["model_id"]).select("model_id", "target", "prediction", "n", "share")


def confusion_report_ptb(spark: SparkSession, root: str) -> DataFrame:
    """The confusion report of the stored binary heads on the binary (normal / abnormal) test beats."""
    return confusion_report(spark, root, "ptb")


def class_signal_profile(spark: SparkSession, root: str, name: str = "arrhythmia") -> DataFrame:
    """Each class's average beat: per split, class and sample position, the beat
    count and the mean, sample standard deviation, minimum and maximum amplitude
    over the valid distinct beats.

    Signals are unfolded into (position, amplitude) points inside each task
    and aggregated by (split, class, position) with a narrow, code-generated
    partial aggregate, so a task sends at most splits x classes x 187 partial
    rows over the network; a class holding most of the beats costs no more
    shuffle than a rare one. (One wide aggregate over 187 x 4 columns measured
    three times slower: that many fields turn code generation off.)
    """
    ds = dataset(name)
    parts = [clean_beats(spark, table_path(root, table), ds.n_classes).select(F.lit(split).alias("split"), "target", "signal")
             for split, table in (("train", ds.train), ("test", ds.test))]
    beats = parts[0].unionByName(parts[1])
    points = beats.select("split", "target", F.posexplode("signal").alias("position", "v"))
    v = F.col("v").cast("double")
    return points.groupBy("split", "target", "position").agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")).select(
        "split", "target", "position", "n", "mean", "std", "min", "max")
