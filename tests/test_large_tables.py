"""Steps whose memory, disk or time must not run away on large tables. All rows are made up."""

import numpy as np
import pandas as pd

from beatline.operators import sampling, sweeps


def test_effect_of_a_parameter_that_never_changes(spark):
    rows = [("a", str(i), 8, 0.1 * i, r) for i, r in enumerate([0.5, 0.7, 0.6])]
    trials = spark.createDataFrame(rows, "experiment string, trial_id string, hidden_size long, dropout double, recall double")
    found = {r.param: r for r in sweeps.parameter_effects(trials, ["hidden_size", "dropout"]).collect()}
    assert found["hidden_size"].correlation is None and found["hidden_size"].best_value == 8
    assert abs(found["dropout"].correlation - 0.5) < 1e-9


def test_a_sample_leaves_wide_rows_where_they_are(spark):
    rows = spark.range(90).selectExpr("id div 3 as beat_id", "id as copy", "array(id, id) as signal")
    for share in (0.0, 0.35, 0.5, 1.0):
        drawn = sampling.sample_exact(rows, share, 4)
        assert drawn.count() == drawn.select("copy").distinct().count() == int(share * 90)
        assert "Window" not in drawn._jdf.queryExecution().optimizedPlan().toString()
    assert set(sampling.sample_exact(rows, 0.5, 4, buckets=1).select("beat_id").collect()) == set(
        sampling.sample_exact(rows, 0.5, 4, buckets=7).select("beat_id").collect())
