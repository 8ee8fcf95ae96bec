"""Beat tables: one heartbeat per row, sample columns in time order, label last.

The files store each sample as its own FLOAT column. We keep the samples in
*file column order* (never sorted by name) and assemble them into one
``signal ARRAY<FLOAT>`` column, which every operator downstream works on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.columns import exact_label, first_bad_position, has_bad_value, integral_label
from beatline.session import written

SAMPLES = 187
KEY_COLUMNS = ("beat_id", "record_id")
LABEL = "target"
# Repeated keys that may be sent to every task.
BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class Dataset:
    """A named dataset: its train and test tables and its number of classes."""

    name: str
    train: str
    test: str
    n_classes: int


# Dataset catalogue: name -> table stems of the pre-split files and class count.
DATASETS = {
    "arrhythmia": Dataset("arrhythmia", "arrhythmia_train", "arrhythmia_test", 5),
    "ptb": Dataset("ptb", "ptb_train", "ptb_test", 2),
}


def dataset(name: str) -> Dataset:
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; known: {sorted(DATASETS)}") from None


def table_path(root: str, table: str) -> str:
    """Path of one Parquet table below a data folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def sample_columns(df: DataFrame, keys=KEY_COLUMNS, label: str = LABEL) -> list[str]:
    """Sample columns in file column order: everything that is not a key or the label."""
    skip = set(keys) | {label}
    return [c for c in df.columns if c not in skip]


def signal_column(df: DataFrame, keys=KEY_COLUMNS, label: str = LABEL) -> Column:
    cols = sample_columns(df, keys, label)
    if not cols:
        raise ValueError("beat table has no sample columns")
    return F.array(*[F.col(c).cast("float") for c in cols])


def assemble_signal(df: DataFrame, keys=KEY_COLUMNS, label: str = LABEL, exact: bool = True) -> DataFrame:
    """Wide beat rows -> keys, ``signal ARRAY<FLOAT>``, ``target BIGINT``.

    With ``exact`` a fractional label raises an error; otherwise it becomes null.
    """
    to_long = exact_label if exact else integral_label
    present = [k for k in keys if k in df.columns]
    return df.select(*present, signal_column(df, keys, label).alias("signal"), to_long(F.col(label)).alias("target"))


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """One beat file -> ``beat_id, record_id, signal, target``; every row kept."""
    return assemble_signal(spark.read.parquet(path))


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Train and test files of a named dataset as one table with a ``split`` column."""
    ds = dataset(name)
    parts = []
    for split, table in (("train", ds.train), ("test", ds.test)):
        beats = read_signals(spark, table_path(root, table))
        parts.append(beats.select("beat_id", F.lit(split).alias("split"), "signal", "target",
                                  F.lit(ds.n_classes).alias("n_classes")))
    return parts[0].unionByName(parts[1])


def label_is_valid(target: Column, n_classes: int) -> Column:
    return target.isNotNull() & (target >= 0) & (target < n_classes)


def beat_status(raw_target: Column, signal: Column, n_classes: int) -> tuple[Column, Column]:
    """(status, bad_position) for one row before repeat detection.

    ``bad_label`` when the label is missing, fractional or out of range,
    ``bad_sample`` when any sample is null or NaN, else ``ok``.
    """
    target = integral_label(raw_target)
    status = (
        F.when(~label_is_valid(target, n_classes) | target.isNull(), F.lit("bad_label"))
        .when(has_bad_value(signal), F.lit("bad_sample"))
        .otherwise(F.lit("ok"))
    )
    return status, first_bad_position(signal)


def valid_beats(df: DataFrame, n_classes: int, label: str = LABEL) -> DataFrame:
    """Rows with a class label and no null or NaN sample (still with repeats)."""
    target = integral_label(F.col(label))
    return df.where(label_is_valid(target, n_classes) & target.isNotNull() & ~has_bad_value(signal_column(df)))


def repeats_apart(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys no other row has, and those that share their keys (null keys are equal).

    Few beats are repeated. What has to bring copies together then shuffles only these, and not every signal.
    """
    again = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    again = written(again.select(*[F.col(k).alias(f"_{k}") for k in keys]), "repeats")
    if again.count() <= BROADCAST_KEYS:
        again = F.broadcast(again)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(again, same, "left_anti"), rows.join(again, same, "left_semi")


def distinct_beats(spark: SparkSession, path: str, n_classes: int) -> DataFrame:
    """The rows of ``clean_beats``, for jobs that read all signals of a large file: only those of repeated beats are shuffled."""
    alone, repeated = (assemble_signal(valid_beats(rows, n_classes), exact=False).select("beat_id", "signal", "target")
                       for rows in repeats_apart(spark.read.parquet(path), ["beat_id"]))
    return alone.unionByName(repeated.dropDuplicates(["beat_id"]))


def clean_beats(spark: SparkSession, path: str, n_classes: int) -> DataFrame:
    """Valid distinct beats of one file: ``beat_id, signal, target``.

    Copies of a beat are identical, so one survives the distinct. The filter is
    applied before the shuffle, and ``dropDuplicates`` aggregates map-side
    first, so only one copy per input split crosses the network.
    """
    raw = spark.read.parquet(path)
    beats = assemble_signal(valid_beats(raw, n_classes), exact=False)
    return beats.select("beat_id", "signal", "target").dropDuplicates(["beat_id"])
