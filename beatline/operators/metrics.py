"""Classification metrics as grouped aggregations.

Every metric takes grouping columns ``by`` so one job scores many runs,
models, batches or trials at once. All of them derive from one sparse
confusion aggregation (``groupBy(by, target, prediction).count()``), which is
a map-side-combined hash aggregate: the shuffle carries at most K*K rows per
group and partition, however many scored rows there are.

Averaging follows the usual conventions for labelled predictions:

* the class set of a group is the union of its true and predicted labels;
* ``micro`` precision, recall and F1 all equal accuracy (one label per row);
* macro recall skips classes never true (``recall_macro``) or scores them 0
  (``recall_macro_zero``); macro precision skips classes never predicted;
  macro F1 averages 2*tp/(support+predicted) over all classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import first_argmax, has_nan, row_cross_entropy


def with_prediction(df: DataFrame, scores: str = "logits", out: str = "prediction") -> DataFrame:
    return df.withColumn(out, first_argmax(F.col(scores)))


def confusion_cells(df: DataFrame, by: Sequence[str], target: str = "target",
                    prediction: str = "prediction") -> DataFrame:
    """Sparse confusion counts: one row per (by, target, prediction) seen."""
    return (df.where(F.col(target).isNotNull() & F.col(prediction).isNotNull())
            .groupBy(*by, F.col(target).alias("target"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def dense_confusion(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fill the confusion matrix of each group over its own class set.

    A group's sparse cells number at most K*K (K = labels it saw), so they are
    gathered into one row per group and the class pairs are expanded from
    it: the scored rows are read once and no join is needed. Missing cells
    count 0.
    """
    by = list(by)
    grouped = cells.groupBy(*by).agg(F.collect_list(F.struct("target", "prediction", "n")).alias("_cells"))
    classes = F.array_sort(F.array_distinct(F.concat(F.transform("_cells", lambda c: c["target"]),
                                                     F.transform("_cells", lambda c: c["prediction"]))))
    counts = F.map_from_entries(F.transform("_cells", lambda c: F.struct(
        F.struct(c["target"].alias("t"), c["prediction"].alias("p")).alias("k"), c["n"].alias("v"))))
    rows = (grouped.select(*by, counts.alias("_counts"), classes.alias("_classes"))
            .select(*by, "_counts", "_classes", F.explode("_classes").alias("target"))
            .select(*by, "_counts", "target", F.explode("_classes").alias("prediction")))
    n = F.element_at(F.col("_counts"), F.struct(F.col("target").alias("t"), F.col("prediction").alias("p")))
    return rows.select(*by, "target", "prediction", F.coalesce(n, F.lit(0)).cast("bigint").alias("n"))


def confusion_counts(df: DataFrame, by: Sequence[str] = ("run_id",), target: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """Dense confusion matrix in long form: ``by, target, prediction, n``."""
    return dense_confusion(confusion_cells(df, by, target, prediction), by)


def confusion_shares(counts: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Add ``share = n / rows with that target``; null for a class never true."""
    row_total = F.sum("n").over(Window.partitionBy(*by, "target"))
    return counts.withColumn("share", F.try_divide(F.col("n").cast("double"), row_total.cast("double")))


def class_stats(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (by, class): ``tp``, ``support`` (rows truly of the class) and ``predicted``.

    Each sparse cell contributes to its true class and to its predicted class,
    so one aggregation yields all three counts for every class of the group.
    """
    roles = F.explode(F.array(
        F.struct(F.col("target").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("target") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                 F.lit(0).cast("bigint").alias("tp")),
    ))
    return (cells.select(*by, roles.alias("r"))
            .groupBy(*by, F.col("r.cls").alias("cls"))
            .agg(F.sum("r.tp").alias("tp"), F.sum("r.support").alias("support"), F.sum("r.predicted").alias("predicted")))


def summarize(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """All headline averages of each group from its class statistics."""
    tp = F.col("tp").cast("double")
    support = F.col("support").cast("double")
    predicted = F.col("predicted").cast("double")
    recall_c = F.try_divide(tp, F.when(support > 0, support))
    precision_c = F.try_divide(tp, F.when(predicted > 0, predicted))
    f1_c = F.try_divide(2.0 * tp, support + predicted)
    n = F.sum("support")
    accuracy = F.try_divide(F.sum("tp").cast("double"), n.cast("double"))
    return stats.groupBy(*by).agg(
        n.cast("bigint").alias("n"),
        accuracy.alias("accuracy"),
        accuracy.alias("f1_micro"),
        F.avg(f1_c).alias("f1_macro"),
        accuracy.alias("precision_micro"),
        F.avg(precision_c).alias("precision_macro"),
        accuracy.alias("recall_micro"),
        F.avg(recall_c).alias("recall_macro"),
        F.avg(F.coalesce(recall_c, F.lit(0.0))).alias("recall_macro_zero"),
        F.sum(F.when(support > 0, recall_c * support)).alias("_weighted_recall_sum"),
    ).withColumn("recall_weighted", F.try_divide(F.col("_weighted_recall_sum"), F.col("n").cast("double"))).drop(
        "_weighted_recall_sum")


def evaluate(df: DataFrame, by: Sequence[str] = ("run_id",), target: str = "target",
             prediction: str = "prediction") -> DataFrame:
    """Accuracy, micro/macro precision, recall and F1 per group of scored rows."""
    cells = confusion_cells(df, by, target, prediction)
    return summarize(class_stats(cells, by), by)


def per_class(df: DataFrame, by: Sequence[str] = ("run_id",), target: str = "target",
              prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall and F1 (the ``average=None`` view)."""
    stats = class_stats(confusion_cells(df, by, target, prediction), by)
    tp = F.col("tp").cast("double")
    return stats.select(
        *by, F.col("cls").alias("target"), "tp", "support", "predicted",
        F.try_divide(tp, F.when(F.col("support") > 0, F.col("support").cast("double"))).alias("recall"),
        F.try_divide(tp, F.when(F.col("predicted") > 0, F.col("predicted").cast("double"))).alias("precision"),
        F.try_divide(2.0 * tp, (F.col("support") + F.col("predicted")).cast("double")).alias("f1"),
    )


def cross_entropy(df: DataFrame, by: Sequence[str] = ("run_id",), scores: str = "logits",
                  target: str = "target") -> DataFrame:
    """Mean cross-entropy per group: ``n, loss, n_nan``.

    Only rows whose target indexes a score count. A NaN score makes the mean
    undefined, so ``loss`` is null for any group holding one.
    """
    z = F.col(scores)
    t = F.col(target)
    rows = df.where(t.isNotNull() & (t >= 0) & (t < F.size(z)))
    nan_row = has_nan(z)
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(nan_row, 1).otherwise(0)).cast("bigint").alias("n_nan"),
        F.avg(F.when(~nan_row, row_cross_entropy(z, t))).alias("_mean"),
    ).select(*by, "n", F.when(F.col("n_nan") == 0, F.col("_mean")).alias("loss"), "n_nan")


def weighted_cross_entropy(df: DataFrame, weights: DataFrame, by: Sequence[str] = ("run_id",),
                           scores: str = "logits", target: str = "target",
                           weight_keys: Sequence[str] = ("target",)) -> DataFrame:
    """Class-weighted mean cross-entropy: sum(w_y * loss) / sum(w_y).

    ``weights`` holds one row per class (``weight_keys`` plus ``weight``); it
    has one row per label of a dataset, so it is broadcast. Classes without a
    weight count 0.
    """
    z = F.col(scores)
    t = F.col(target)
    rows = df.where(t.isNotNull() & (t >= 0) & (t < F.size(z)))
    joined = rows.join(F.broadcast(weights.select(*weight_keys, "weight")), list(weight_keys), "left")
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    nan_row = has_nan(z)
    agg = joined.groupBy(*by).agg(
        F.sum(F.when(nan_row, 1).otherwise(0)).alias("_nan"),
        F.sum(F.when(~nan_row, w * row_cross_entropy(z, t))).alias("_num"),
        F.sum(w).alias("_den"),
    )
    return agg.select(*by, F.when((F.col("_nan") == 0) & (F.col("_den") != 0),
                                  F.try_divide(F.col("_num"), F.col("_den"))).alias("loss"))


def batch_mean_metrics(batched: DataFrame, by: Sequence[str] = ("run_id",), batch: str = "batch_id",
                       scores: str = "logits", target: str = "target",
                       prediction: str = "prediction") -> DataFrame:
    """Loss, macro recall and accuracy per batch, then their unweighted means.

    A short last batch counts as much as a full one, and a batch whose value is
    undefined is skipped by the mean, as a tuning loop logging per-batch means
    would report.
    """
    group = [*by, batch]
    scored = batched.where(F.col(target).isNotNull())
    losses = cross_entropy(scored, group, scores, target).select(*group, "loss")
    quality = evaluate(scored, group, target, prediction).select(*group, "recall_macro", "accuracy")
    per_batch = quality.join(losses, group, "left")
    return per_batch.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("loss").alias("loss"),
        F.avg("recall_macro").alias("recall"),
        F.avg("accuracy").alias("accuracy"),
    )
