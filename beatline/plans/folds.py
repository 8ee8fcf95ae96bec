"""Cross-validation over recordings: how a classifier does on people it has never seen.

Beats of one recording resemble each other, so a random split of beats lets a model meet every person
during training. Here a recording lies in one fold, and its beats are predicted by a model that was
fitted on the other folds alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import metrics
from beatline.operators.balance import class_weights
from beatline.operators.fitting import FitSettings, fit, predict
from beatline.operators.sampling import deal_groups
from beatline.operators.validation import read_clean, with_status, write_validated
from beatline.session import fresh_dir, job_dir
from beatline.sources.beats import SAMPLES, dataset, read_table, signal_column
from beatline.sources.store import VersionedTable, source_key

PREDICTION_SCHEMA = "beat_id bigint, record_id bigint, fold int, target bigint, prediction bigint"


def predict_unseen(beats: DataFrame, folds: int, n_classes: int, settings: FitSettings | None = None,
                   group: str = "record_id", seed: int = 42) -> DataFrame:
    """Each beat's class as predicted by a model that has seen no beat of its group.

    ``beats`` has ``beat_id, signal, target`` and the group; it should be a stored table, as it is read
    more than once. The dealt beats are written by fold, so a fit reads only the folds it learns from.
    With fewer than two groups there is nothing to learn from, and no row.
    """
    spark = beats.sparkSession
    dealt = deal_groups(beats, group, folds, seed).select(F.col(group).alias("_group"), "fold")
    path = fresh_dir(spark, "folds")
    (beats.join(dealt, F.col(group).eqNullSafe(F.col("_group"))).select("beat_id", group, "signal", "target", "fold")
     .write.partitionBy("fold").parquet(f"{path}/beats"))
    names = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    if len(names) < 2:
        return spark.createDataFrame([], PREDICTION_SCHEMA.replace("record_id", group))
    table = spark.read.parquet(f"{path}/beats")
    for fold in names:
        others = table.where(F.col("fold") != fold)
        # Square roots lift rare classes without giving up the common ones.
        weights = class_weights(others).select("target", F.sqrt("weight").alias("w"))
        model = fit(others.join(F.broadcast(weights), "target"), settings or FitSettings(), SAMPLES, n_classes, "w")
        scored = predict(model, table.where(F.col("fold") == fold), keep=("beat_id", group, "fold", "target"))
        (scored.select("beat_id", group, "fold", "target", F.col("prediction").cast("bigint").alias("prediction"))
         .write.mode("append").parquet(f"{path}/predictions"))
    return spark.read.parquet(f"{path}/predictions")


def fold_scores(predictions: DataFrame) -> DataFrame:
    """``fold, n, accuracy, recall_macro`` of each fold."""
    return metrics.evaluate(predictions, ["fold"]).select("fold", "n", "accuracy", "recall_macro")


def score_spread(scores: DataFrame) -> DataFrame:
    """``metric, mean, spread``: the mean over the folds and their sample standard deviation."""
    named = scores.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                              for m in ("accuracy", "recall_macro")])).alias("m")).select("m.*")
    return named.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread"))


def cross_validate_recordings(spark: SparkSession, root: str, name: str = "arrhythmia", folds: int = 5,
                              store: str | None = None) -> DataFrame:
    """Predict every valid training beat by a model fitted on other recordings.

    The scores of each fold, and their mean and spread, are kept in the tables ``scores`` and ``spread``
    of the store.
    """
    ds = dataset(name)
    raw = read_table(spark, root, ds.train)
    rows = raw.select("beat_id", "record_id", F.lit("train").alias("split"), signal_column(raw).alias("signal"),
                      F.col("target").alias("raw_target"))
    checked, valid = with_status(rows, ds.n_classes), fresh_dir(spark, "clean", name)
    write_validated(checked, valid)
    beats = read_clean(spark, valid, checked.schema).withColumn("target", F.col("raw_target").cast("bigint"))
    predictions = predict_unseen(beats, folds, ds.n_classes)
    out = store or job_dir(spark, "cross_validation", source_key(root), name)
    scores = VersionedTable(spark, f"{out}/scores")
    of_folds = fold_scores(predictions)
    version = scores.commit(of_folds)
    VersionedTable(spark, f"{out}/spread").commit(score_spread(scores.read(of_folds.schema, version)), version)
    return predictions.select("beat_id", "record_id", "fold", "target", "prediction")
