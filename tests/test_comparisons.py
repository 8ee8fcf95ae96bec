"""Comparisons of runs and trials against worked examples and brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from beatline.operators import comparisons, metrics, sweeps
from beatline.operators.running import running


def test_even_split_chance(spark):
    splits = [(1, 7), (7, 1), (3, 3), (0, 0), (0, 5), (600, 700), (9000, 9400)]
    rows = spark.createDataFrame(splits, "a long, b long")
    found = rows.select("a", "b", comparisons.even_split_chance(F.col("a"), F.col("b")).alias("p")).collect()
    for a, b, p in found:
        tail = sum(math.comb(a + b, i) for i in range(min(a, b) + 1))
        assert p == pytest.approx(min(1.0, float(2 * tail / 2 ** (a + b)) if a + b < 1000 else 2 * tail / (1 << (a + b))), rel=1e-8)
    assert found[0].p == pytest.approx(0.0703125)


def test_running_in_a_group_that_spans_many_ranges(spark):
    draw = random.Random(5)
    rows = [("large" if i % 10 else "small", k, draw.randrange(9)) for i, k in enumerate(draw.sample(range(5000), 1500))]
    found = running(spark.createDataFrame(rows, "g string, k long, v long").withColumn("top", F.col("v")), ["g"], "k",
                    sums=["v"], maxima=["top"]).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [v for g, k, v in rows if g == r.g and k < r.k]
        assert r.v_before == sum(earlier) and r.top_before == max(earlier, default=None)
        assert r.v_all == sum(v for g, _, v in rows if g == r.g)


def test_screening_threshold(spark):
    draw = random.Random(8)
    rows = [("run", draw.randrange(3), [float(draw.randrange(4)), float(draw.randrange(6)), -900.0]) for _ in range(400)]
    odd = [("run", 1, [0.0, float("nan")]), ("run", None, [0.0, 1.0]), ("run", 1, [2.0]), ("run", 0, None), ("calm", 0, [1.0, 0.0])]
    found = comparisons.screening_threshold(spark.createDataFrame(rows + odd, "run_id string, target long, logits array<double>"))
    [r] = found.collect()
    scores = [(z[1] - z[0], t > 0) for _, t, z in rows]
    sick, well = [s for s, t in scores if t], [s for s, t in scores if not t]
    threshold = max(s for s, _ in scores if sum(x >= s for x in sick) * 20 >= 19 * len(sick))
    flagged = sum(s >= threshold for s, _ in scores)
    assert (r.n, r.n_abnormal, r.n_flagged) == (400, len(sick), flagged)
    assert r.threshold == pytest.approx(threshold)
    assert r.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in sick for b in well) / len(sick) / len(well))


def test_average_scores(spark):
    pairs = zip([0, 0, 0, 0, 0, 1, 1, 2], [0, 0, 0, 0, 1, 1, 3, 1])
    rows = [("run", t, [float(i == p) for i in range(4)]) for t, p in pairs] + [("two", 1, [0.0, 1.0]), ("two", 0, [0.0, 1.0])]
    scored = metrics.with_prediction(spark.createDataFrame(rows, "run_id string, target long, logits array<double>"))
    found = {r.run_id: list(r)[1:] for r in comparisons.average_scores(scored).collect()}
    assert found["run"] == [pytest.approx(0.809524, abs=1e-6), 0.625, pytest.approx(0.655556, abs=1e-6), None, None, None]
    assert found["two"][3:] == [0.5, 1.0, pytest.approx(2 / 3)]


def test_parameter_effects(spark):
    rows = [("sweep", "a", 1, 0.8), ("sweep", "b", 2, 0.7), ("sweep", "c", 2, 0.9), ("sweep", "d", 3, 0.95), ("sweep", "e", 9, None)]
    trials = spark.createDataFrame(rows, "experiment string, trial_id string, hidden_size long, recall double")
    [r] = sweeps.parameter_effects(trials, ["hidden_size"]).collect()
    assert (r.trials, r.scored, r.low, r.high, r.best_value) == (5, 4, 1.0, 9.0, 3.0)
    assert r.correlation == pytest.approx(0.632456, abs=1e-6)


def test_efficient_trials_keep_equal_ones_together(spark):
    rows = [("a", 0.5, 1.0), ("b", 0.5, 1.0), ("c", 0.5, 2.0), ("d", 0.4, 1.0), ("e", 0.9, 3.0), ("f", None, 0.1), ("g", 0.8, float("nan"))]
    trials = spark.createDataFrame([("sweep", *r) for r in rows], "experiment string, trial_id string, recall double, time_total_s double")
    assert {r.trial_id for r in sweeps.efficient_trials(trials).collect()} == {"a", "b", "e"}
