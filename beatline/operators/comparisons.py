"""Comparing runs on the beats they scored: screening thresholds, paired tests, averages by class size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import log_sum_exp
from beatline.operators.metrics import class_stats, confusion_cells
from beatline.operators.running import running


def abnormal_score(scores: Column) -> Column:
    """Log odds of "any class but 0" against class 0, from raw class scores."""
    return log_sum_exp(F.slice(scores, 2, F.size(scores))) - F.element_at(scores, 1)


def screening_threshold(df: DataFrame, by: Sequence[str] = ("run_id",), scores: str = "logits",
                        target: str = "target", percent: int = 95) -> DataFrame:
    """The highest threshold that flags at least ``percent`` of each group's abnormal rows, and the AUC.

    Class 0 is normal, every other class abnormal. Rows without a label, with
    fewer than two scores or with a score that is not finite are left out, and
    so are groups without abnormal rows. Rows of equal score are counted
    together first, so only distinct scores are sorted.
    """
    by = list(by)
    finite = F.forall(scores, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = df.where(F.col(target).isNotNull() & (F.size(scores) >= 2) & finite)
    score = abnormal_score(F.col(scores).cast("array<double>"))
    points = usable.groupBy(*by, score.alias("score")).agg(
        F.count_if(F.col(target) != 0).alias("abnormal"), F.count_if(F.col(target) == 0).alias("normal"))
    ranked = running(points, by, "score", sums=["abnormal", "normal"]).where(F.col("abnormal_all") > 0)
    caught = F.col("abnormal_all") - F.col("abnormal_before")
    alarms = F.col("normal_all") - F.col("normal_before")
    enough = caught * 100 >= F.col("abnormal_all") * percent
    won = F.col("abnormal").cast("double") * (F.col("normal_before") + F.col("normal") / 2)
    found = ranked.groupBy(*by).agg(
        F.max("abnormal_all").alias("n_abnormal"), F.max("normal_all").alias("n_normal"), F.sum(won).alias("won"),
        F.max(F.when(enough, F.struct("score", caught.alias("caught"), alarms.alias("alarms")))).alias("at"))
    flagged = F.col("at.caught") + F.col("at.alarms")
    return found.select(
        *by, (F.col("n_abnormal") + F.col("n_normal")).alias("n"), "n_abnormal", F.col("at.score").alias("threshold"),
        flagged.alias("n_flagged"), (F.col("at.caught") / F.col("n_abnormal")).alias("recall"),
        (F.col("at.caught") / flagged).alias("precision"),
        F.try_divide(F.col("won"), F.col("n_abnormal").cast("double") * F.col("n_normal")).alias("auc"))


def log_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, Stirling's series beyond."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def even_split_chance(a: Column, b: Column) -> Column:
    """Chance that ``a + b`` fair coin tosses split at least as unevenly as ``a`` against ``b``.

    The binomial tail is summed from its largest term down. Each term follows
    from the one before; after eight times the root of the number of tosses
    the rest is below the precision of a double.
    """
    tosses, few = a + b, F.least(a, b)
    largest = F.exp(log_factorial(tosses) - log_factorial(few) - log_factorial(tosses - few) - tosses * math.log(2))
    terms = F.least(few, F.ceil(8 * F.sqrt(tosses.cast("double"))).cast("bigint"))

    def add(state, i):
        term = state["term"] * (few - i) / (tosses - few + 1 + i)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    total = F.aggregate(F.sequence(F.lit(0).cast("bigint"), terms), start, add, lambda state: state["total"])
    return F.least(F.lit(1.0), 2 * largest * total)


def compare_run_pairs(df: DataFrame, run: str = "run_id", beat: str = "beat_id", target: str = "target",
                      prediction: str = "prediction") -> DataFrame:
    """Every two runs on the beats both scored, with an exact sign test on the beats only one got right.

    A run gets a beat right when all its labelled rows of the beat do. Each
    run's results on 64 neighbouring beats are packed into two numbers before
    runs meet, so a join row settles up to 64 beats.
    """
    right = F.coalesce(F.col(prediction) == F.col(target), F.lit(False))
    beats = df.where(F.col(target).isNotNull()).groupBy(F.col(run).alias("run"), F.col(beat).alias("beat")).agg(
        F.min(right).alias("right"))
    zero = F.lit(0).cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("beat", F.lit(64)).cast("int"))
    words = beats.groupBy(F.shiftright("beat", 6).alias("word"), "run").agg(
        F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("right"), bit).otherwise(zero)).alias("right"))
    a = words.select("word", *[F.col(c).alias(f"{c}_a") for c in ("run", "seen", "right")])
    b = words.select("word", *[F.col(c).alias(f"{c}_b") for c in ("run", "seen", "right")])
    both = F.col("seen_a").bitwiseAND(F.col("seen_b"))
    right_a, right_b = both.bitwiseAND(F.col("right_a")), both.bitwiseAND(F.col("right_b"))

    def beats_in(bits):
        return F.sum(F.bit_count(bits)).cast("bigint")

    counts = a.join(b, "word").where((F.col("run_a") < F.col("run_b")) & (both != 0)).groupBy("run_a", "run_b").agg(
        beats_in(both).alias("n"), beats_in(right_a.bitwiseAND(right_b)).alias("both_right"),
        beats_in(right_a.bitwiseAND(F.bitwise_not(right_b))).alias("only_a"),
        beats_in(right_b.bitwiseAND(F.bitwise_not(right_a))).alias("only_b"))
    return counts.withColumn("p_value", even_split_chance(F.col("only_a"), F.col("only_b")))


def average_scores(df: DataFrame, by: Sequence[str] = ("run_id",), scores: str = "logits", target: str = "target",
                   prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 weighted by class size, and those of class 1 in two-class groups.

    Classes never predicted have no precision and are left out of its average.
    A group has two classes when all its labelled rows hold two scores.
    """
    by = list(by)
    cells = confusion_cells(df.withColumn("_two", F.size(scores) == 2), [*by, "_two"], target, prediction)
    stats = class_stats(cells, [*by, "_two"]).groupBy(*by, "cls").agg(
        F.min("_two").alias("two"), *[F.sum(c).cast("double").alias(c) for c in ("tp", "support", "predicted")])
    tp, support, predicted = F.col("tp"), F.col("support"), F.col("predicted")
    precision, recall = F.try_divide(tp, predicted), F.try_divide(tp, support)
    f1 = F.try_divide(2 * tp, support + predicted)
    positive = F.col("cls") == 1
    found = stats.groupBy(*by).agg(
        F.min("two").alias("two"),
        F.try_divide(F.sum(precision * support), F.sum(F.when(predicted > 0, support))).alias("precision_weighted"),
        F.try_divide(F.sum(tp), F.sum(support)).alias("recall_weighted"),
        F.try_divide(F.sum(f1 * support), F.sum(support)).alias("f1_weighted"),
        F.max(F.when(positive, precision)).alias("precision"), F.max(F.when(positive, recall)).alias("recall"),
        F.max(F.when(positive, f1)).alias("f1"))
    return found.select(*by, "precision_weighted", "recall_weighted", "f1_weighted",
                        *[F.when(F.col("two"), F.col(c)).alias(f"{c}_binary") for c in ("precision", "recall", "f1")])
