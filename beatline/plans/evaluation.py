"""Jobs that score stored predictions (``scored_beats``): one row per run.

Rows with a null label are skipped; every other row counts, so a beat scored
twice counts twice. The predicted class is the first largest score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import metrics
from beatline.operators.balance import class_weights
from beatline.operators.sampling import assign_batches
from beatline.plans.sampling import valid_keys
from beatline.sources.beats import DATASETS, read_table

BATCH_SIZE = 32


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores with the predicted class attached."""
    return metrics.with_prediction(read_table(spark, root, "scored_beats"))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return scored_rows(spark, root).where(F.col("target").isNotNull())


def predicted_classes(spark: SparkSession, root: str) -> DataFrame:
    """run_id, beat_id, prediction for every stored row, repeats kept."""
    return scored_rows(spark, root).select("run_id", "beat_id", "prediction")


def run_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    return metrics.evaluate(labelled_rows(spark, root), ["run_id"])


def run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return run_metrics_table(spark, root).select("run_id", "n", "accuracy")


def run_precision(spark: SparkSession, root: str) -> DataFrame:
    return run_metrics_table(spark, root).select("run_id", "precision_micro", "precision_macro")


def run_recall(spark: SparkSession, root: str) -> DataFrame:
    return run_metrics_table(spark, root).select("run_id", "recall_micro", "recall_macro", "recall_macro_zero")


def evaluate_runs(spark: SparkSession, root: str) -> DataFrame:
    """The headline metrics of every run, as the training notebooks print them."""
    return run_metrics_table(spark, root).select(
        "run_id", "n", "accuracy", "f1_micro", "f1_macro", "precision_micro", "precision_macro", "recall_macro")


def run_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(labelled_rows(spark, root), ["run_id"])


def run_confusion_shares(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_shares(run_confusion_counts(spark, root), ["run_id"])


def run_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cross_entropy(read_table(spark, root, "scored_beats"), ["run_id"])


def training_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency class weights of each dataset's training beats, keyed by class count.

    Only ids and labels of valid beats cross the shuffle of the distinct.
    """
    parts = []
    for ds in DATASETS.values():
        beats = valid_keys(spark, root, ds.train, ds.n_classes)
        parts.append(class_weights(beats).select(F.lit(ds.n_classes).alias("n_scores"), "target", "weight"))
    return parts[0].unionByName(parts[1])


def run_weighted_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Weighted loss per run; five-score runs take five-class weights, two-score runs binary ones."""
    rows = read_table(spark, root, "scored_beats").withColumn("n_scores", F.size("logits"))
    return metrics.weighted_cross_entropy(rows, training_class_weights(spark, root), ["run_id"],
                                          weight_keys=("n_scores", "target"))


def batched_rows(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Each run's labelled rows cut into consecutive batches, ordered by beat and then scores."""
    return assign_batches(labelled_rows(spark, root), size=size, key="beat_id", by=["run_id"],
                          extra_order=["logits"])


def run_batch_mean_metrics(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    return metrics.batch_mean_metrics(batched_rows(spark, root, size), ["run_id"])


def held_out_gap(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Whole-test-set macro recall beside the batch-mean recall a tuning log would show."""
    whole = run_recall(spark, root).select("run_id", "recall_macro")
    batch = run_batch_mean_metrics(spark, root, size).select("run_id", F.col("recall").alias("batch_mean_recall"))
    return whole.join(batch, "run_id", "full").select(
        "run_id", "recall_macro", "batch_mean_recall",
        (F.col("batch_mean_recall") - F.col("recall_macro")).alias("gap"))


def run_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class: support, predicted count, true positives, precision, recall and F1.

    A class never predicted has a null precision, a class never true a null recall.
    """
    per = metrics.per_class(labelled_rows(spark, root), ["run_id"])
    return per.select("run_id", "target", F.col("support").cast("bigint").alias("support"),
                      F.col("predicted").cast("bigint").alias("predicted"), F.col("tp").cast("bigint").alias("tp"),
                      "precision", "recall", "f1")
