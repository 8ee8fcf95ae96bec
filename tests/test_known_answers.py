"""Small inputs built here, with answers worked out by hand or by brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.functions.columns import first_argmax, row_cross_entropy
from beatline.operators import metrics, sampling
from beatline.operators.trials import prune_decisions, reconcile

TARGETS = [0, 0, 0, 0, 0, 1, 1, 2]
PREDICTIONS = [0, 0, 0, 0, 1, 1, 3, 1]


def one_hot(p, k=4):
    return [1.0 if c == p else 0.0 for c in range(k)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("r", i, t, one_hot(p)) for i, (t, p) in enumerate(zip(TARGETS, PREDICTIONS))]
    df = spark.createDataFrame(rows, "run_id string, beat_id long, target long, logits array<double>")
    return metrics.with_prediction(df)


def test_averages(scored):
    r = metrics.evaluate(scored, ["run_id"]).first()
    assert r["accuracy"] == pytest.approx(0.625)
    assert r["f1_micro"] == r["precision_micro"] == r["recall_micro"] == pytest.approx(0.625)
    assert r["recall_macro"] == pytest.approx(0.433333, abs=1e-6)
    assert r["recall_macro_zero"] == pytest.approx(0.325)
    assert r["precision_macro"] == pytest.approx(0.444444, abs=1e-6)
    assert r["f1_macro"] == pytest.approx(0.322222, abs=1e-6)


def test_confusion_shares_of_a_class_never_true_are_null(scored):
    counts = metrics.confusion_counts(scored, ["run_id"])
    assert counts.count() == 16
    assert counts.agg(F.sum("n")).first()[0] == 8
    shares = metrics.confusion_shares(counts, ["run_id"]).where(F.col("target") == 3).collect()
    assert len(shares) == 4 and all(r["share"] is None for r in shares)


def test_batch_means(scored):
    four = metrics.batch_mean_metrics(sampling.assign_batches(scored, 4, by=["run_id"]), ["run_id"]).first()
    assert four["recall"] == pytest.approx(0.583333, abs=1e-6)
    three = metrics.batch_mean_metrics(sampling.assign_batches(scored, 3, by=["run_id"]), ["run_id"]).first()
    assert three["accuracy"] == pytest.approx(0.555556, abs=1e-6)
    assert three["batches"] == 3


def test_first_argmax(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([9.0, float("nan"), 3.0],), ([],)], "z array<double>")
    assert [r[0] for r in df.select(first_argmax(F.col("z"))).collect()] == [1, 1, None]


def test_stable_cross_entropy(spark):
    df = spark.createDataFrame([("r", [1000.0, 999.0, 0.0], 1)], "run_id string, logits array<double>, target long")
    assert df.select(row_cross_entropy(F.col("logits"), F.col("target"))).first()[0] == pytest.approx(1.313262, abs=1e-6)
    two = spark.createDataFrame([("r", [1000.0, 999.0, 0.0], 0), ("r", [1000.0, 999.0, 0.0], 1)],
                                "run_id string, logits array<double>, target long")
    weights = spark.createDataFrame([(0, 1.0), (1, 3.0)], "target long, weight double")
    loss = metrics.weighted_cross_entropy(two, weights, ["run_id"]).first()["loss"]
    assert loss == pytest.approx(1.063262, abs=1e-6)


def _beats(spark, sizes, dims=6, seed=0):
    rng = np.random.default_rng(seed)
    rows, next_id = [], 100
    for c, n in sizes.items():
        for _ in range(n):
            rows.append((next_id, c, [float(v) for v in rng.normal(c, 1.0, dims)]))
            next_id += 1
    return spark.createDataFrame(rows, "beat_id long, target long, signal array<float>")


def _brute_force(beats_df, k):
    rows = beats_df.collect()
    out = {}
    for a in rows:
        cands = sorted((math.dist(np.asarray(a["signal"], dtype=np.float64), np.asarray(b["signal"], dtype=np.float64)),
                        b["beat_id"]) for b in rows if b["target"] == a["target"] and b["beat_id"] != a["beat_id"])
        out[a["beat_id"]] = [bid for _, bid in cands[:k]]
    return out


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.range(11).withColumnRenamed("id", "beat_id")
    assert sampling.sample_exact(df, 0.7, 5).count() == 7
    a = {r[0] for r in sampling.sample_exact(df.repartition(1), 0.7, 5, buckets=1).collect()}
    b = {r[0] for r in sampling.sample_exact(df.repartition(7), 0.7, 5, buckets=5).collect()}
    assert a == b
    parts = sampling.split_exact(spark.range(50).withColumnRenamed("id", "beat_id"), 0.8, 3)
    assert parts.where("part = 'train'").count() == 40 and parts.count() == 50


def test_pruning_flags(spark):
    # Recall values of one rung in arrival order, with the decisions the successive-halving rule gives.
    recalls = [.9509, .9576, .9535, .9598, .9489, .9504, .9551, .9493, .9554, .9556]
    stopped = [False, False, True, False, True, True, False, True, False, False]
    rows = [("sweep", f"t{i:02d}", 1, 1000 + i, r, 0.1, 0.9) for i, r in enumerate(recalls)]
    df = spark.createDataFrame(rows, "experiment string, trial_id string, training_iteration int, timestamp long, "
                                     "recall double, loss double, accuracy double")
    got = {r["trial_id"]: r["stopped"] for r in prune_decisions(df, factor=3, max_t=5).collect()}
    assert [got[f"t{i:02d}"] for i in range(10)] == stopped


def test_equally_good_matches_of_an_export_row_always_give_the_same_trial(spark):
    config = "struct<hidden_size:bigint,dropout:double,num_blocks:bigint,num_heads:bigint,num_layers:bigint>"
    line = lambda sweep, trial, recall: (7, 1, sweep, trial, 0.5, recall, 0.9, (32, 0.1, 2, None, None))
    lines = spark.createDataFrame([line("b", "t1", 0.8), line("a", "t3", 0.8), line("a", "t2", 0.8), line("a", "t1", 0.7)],
                                  f"timestamp long, pid int, experiment string, trial_id string, loss double, recall double, accuracy double, config {config}")
    exports = spark.createDataFrame([("f", 7, 1, 0.5, 0.8, 0.9, 32, 0.1, 2, None, None)],
                                    "export_file string, _ts long, _pid int, _loss double, _recall double, _accuracy double, "
                                    "hidden_size long, dropout double, num_blocks long, num_heads long, num_layers long")
    for parts in (1, 3, 4):
        row = reconcile(exports, lines.repartition(parts, "trial_id", "experiment")).first()
        assert (row["experiment"], row["trial_id"], row["status"]) == ("a", "t2", "match")
