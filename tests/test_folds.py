"""Whole recordings are dealt into even folds, and no model predicts a recording it has seen."""

import random

import pytest
from pyspark.sql import functions as F

from beatline.operators import metrics
from beatline.operators.sampling import deal_groups
from beatline.plans import folds
from beatline.session import fresh_dir
from beatline.sources.beats import SAMPLES
from beatline.sources.store import VersionedTable


@pytest.mark.parametrize("sizes", [[50, 1, 1, 1, 1, 1, 1], [3] * 17, [7], [4, 9, 2], [random.Random(5).randint(1, 40) for _ in range(60)]])
def test_groups_are_dealt_evenly(spark, sizes):
    rows = [(None if g == 0 else g,) for g, n in enumerate(sizes) for _ in range(n)]
    dealt = deal_groups(spark.createDataFrame(rows, "record_id long"), "record_id", 5).collect()
    assert {r.record_id or 0: r.n for r in dealt} == dict(enumerate(sizes)) and len(dealt) == len(sizes)
    held = {}
    for r in dealt:
        held[r.fold] = held.get(r.fold, 0) + r.n
    assert sorted(held) == list(range(min(5, len(sizes))))
    assert max(held.values()) - min(held.values()) <= max(sizes)


def test_models_never_see_the_recording_they_predict(spark):
    """Each made-up recording has a class of its own, so a model that has not seen it is always wrong."""
    rows = [(g * 10 + i, g, [float(g == s) for s in range(SAMPLES)], g) for g in range(3) for i in range(10)]
    beats = spark.createDataFrame(rows, "beat_id long, record_id long, signal array<float>, target long")
    found = folds.predict_unseen(beats, 5, 3).collect()
    assert sorted(r.beat_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.prediction != r.target for r in found)
    assert folds.predict_unseen(beats.where("record_id = 1"), 5, 3).collect() == []


def test_cross_validation_of_the_training_beats(spark, root):
    store = fresh_dir(spark, "test-folds")
    found = folds.cross_validate_recordings(spark, root, store=store)
    assert found.columns == ["beat_id", "record_id", "fold", "target", "prediction"]
    assert found.count() == found.select("beat_id").distinct().count()
    assert found.groupBy("record_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    quality = metrics.evaluate(found, []).first()
    assert quality["accuracy"] >= 0.75 and quality["recall_macro"] >= 0.5
    scores = VersionedTable(spark, f"{store}/scores").read(folds.fold_scores(found).schema).collect()
    spread = VersionedTable(spark, f"{store}/spread").read(spark.createDataFrame([], "metric string, mean double, spread double").schema)
    mean = {r["metric"]: r["mean"] for r in spread.collect()}
    assert mean["accuracy"] == pytest.approx(sum(r["accuracy"] for r in scores) / len(scores))


def test_cross_validation_of_odd_rows(spark, odd_root):
    found = folds.cross_validate_recordings(spark, odd_root, store=fresh_dir(spark, "test-folds"))
    assert found.where("prediction is null or target is null or fold is null").count() == 0
