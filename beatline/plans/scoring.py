"""Score the valid distinct test beats, padded to 192 samples, with a prediction function of the caller."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.scoring import linear_heads
from beatline.operators.scoring import score_model as score_beats
from beatline.operators.signals import pad_signal
from beatline.session import spread_for_python
from beatline.sources.beats import clean_beats, dataset, read_table, table_path

def test_beats(spark: SparkSession, root: str, name: str = "arrhythmia") -> DataFrame:
    ds = dataset(name)
    beats = spread_for_python(clean_beats(spark, table_path(root, ds.test), ds.n_classes), "beat_id")
    return beats.select("beat_id", pad_signal(F.col("signal")).alias("signal"))


def score_model(spark: SparkSession, root: str, model_id: str = "linear_five_a") -> DataFrame:
    """A user-supplied prediction function over batches: here a stored linear head on the first 187 samples."""
    heads = {h.model_id: h for h in linear_heads(read_table(spark, root, "model_weights"), classes=5, features=187)}
    head = heads[model_id]
    w = np.asarray(head.weight)
    b = np.asarray(head.bias)

    def make():
        def predict(x):
            return np.asarray(x, dtype=np.float64)[:, : w.shape[1]] @ w.T + b
        return predict

    return score_beats(test_beats(spark, root), make).select(F.lit(model_id).alias("model"), "beat_id", "logits",
                                                                "prediction")
