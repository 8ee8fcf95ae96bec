"""Mini-batch training and searches that stop weak trials while they run."""

import os
import shutil
from dataclasses import replace

import numpy as np
import pytest
from beatline.operators.trials import prune_decisions
from beatline.sources.store import data_state


def _loss(network, x, target):
    z = network.scores(x)
    return float(np.mean(np.log(np.exp(z - z.max(1, keepdims=True)).sum(1)) + z.max(1) - z[np.arange(len(target)), target]))


@pytest.fixture(scope="module")
def beats(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(1500, 12)).astype(np.float32)
    target = (x[:, 0] * x[:, 1] > 0).astype(int)
    return spark.createDataFrame([(i, x[i].tolist(), int(target[i])) for i in range(1500)], "beat_id long, signal array<float>, target long")


def test_changed_data_has_another_state(spark, small_root, tmp_path):
    shutil.copyfile(os.path.join(small_root, "search_space.parquet"), tmp_path / "search_space.parquet")
    before = data_state(spark, str(tmp_path), ["search_space"])
    assert data_state(spark, str(tmp_path), ["search_space"]) == before
    shutil.copyfile(os.path.join(small_root, "model_weights.parquet"), tmp_path / "search_space.parquet")
    assert data_state(spark, str(tmp_path), ["search_space"]) != before
