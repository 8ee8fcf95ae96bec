"""Analysis of tuning trials: final reports, pruning, rankings, export checks, surfaces.

A trial is (experiment, trial_id). Every operator groups by trial or by
experiment and rung, so the work spreads over as many tasks as there are
trials; nothing collects a sweep on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import nan_to_null

TRIAL = ("experiment", "trial_id")
METRICS = ("loss", "recall", "accuracy")
PARAMS = ("hidden_size", "dropout", "num_blocks", "num_heads", "num_layers")


def final_report_struct() -> Column:
    """The ordering that picks a trial's final report: highest iteration, then latest
    timestamp, then largest total time (the metrics ride along)."""
    return F.struct(F.col("training_iteration").alias("training_iteration"), F.col("timestamp").alias("timestamp"),
                    F.col("time_total_s").alias("time_total_s"), F.col("loss").alias("loss"),
                    F.col("recall").alias("recall"), F.col("accuracy").alias("accuracy"))


def last_reports(reports: DataFrame) -> DataFrame:
    """One row per trial with its final report and the number of distinct report lines.

    Exact repeated lines count once. The choice is a ``max`` over a struct, a
    partial aggregation, so a trial's lines never need to meet in one task
    before the final merge.
    """
    lines = reports.dropDuplicates()
    agg = lines.groupBy(*TRIAL).agg(F.max(final_report_struct()).alias("last"), F.count(F.lit(1)).alias("reports"))
    return agg.select(
        *TRIAL, F.col("last.training_iteration").alias("training_iteration"),
        nan_to_null(F.col("last.loss")).alias("loss"), nan_to_null(F.col("last.recall")).alias("recall"),
        nan_to_null(F.col("last.accuracy")).alias("accuracy"),
        F.timestamp_seconds(F.col("last.timestamp")).alias("reported_at"),
        F.col("reports").cast("bigint").alias("reports"),
        F.col("last").alias("last"))


def merge_final(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rule of the trial table: the larger final-report struct wins.

    Both sides hold ``experiment, trial_id, last``; ``max`` is associative and
    idempotent, so replaying a batch or merging in any order gives the same table.
    """
    return (current.select(*TRIAL, "last").unionByName(incoming.select(*TRIAL, "last"))
            .groupBy(*TRIAL).agg(F.max("last").alias("last")))


def trial_table(params: DataFrame, finals: DataFrame) -> DataFrame:
    """Each parameter row beside its final report; ``reported`` tells whether one exists."""
    keyed = params.withColumn("trial_id", F.split(F.col("trial_dir"), "_").getItem(1))
    joined = keyed.join(finals.select(*TRIAL, "last"), list(TRIAL), "left")
    return joined.select(
        "experiment", "trial_id", "trial_dir", "dropout", "hidden_size", "num_blocks", "num_heads", "num_layers",
        "output_size",
        nan_to_null(F.col("last.loss")).alias("loss"), nan_to_null(F.col("last.recall")).alias("recall"),
        nan_to_null(F.col("last.accuracy")).alias("accuracy"),
        F.col("last.training_iteration").alias("training_iteration"),
        F.col("last.time_total_s").alias("time_total_s"),
        F.timestamp_seconds(F.col("last.timestamp")).alias("reported_at"),
        F.col("last").isNotNull().alias("reported"))


def rungs(grace: int, factor: int, max_t: int) -> list[int]:
    """Rung iterations grace * factor**i below max_t."""
    if grace < 1 or factor < 2:
        raise ValueError("grace must be >= 1 and factor >= 2")
    out, it = [], grace
    while it < max_t:
        out.append(it)
        it *= factor
    return out


def rung_reports(reports: DataFrame) -> DataFrame:
    """Distinct report lines, one per trial and iteration (the later timestamp wins)."""
    lines = reports.dropDuplicates()
    latest = F.max_by(F.struct("timestamp", "recall", "loss", "accuracy"), "timestamp")
    agg = lines.groupBy(*TRIAL, "training_iteration").agg(latest.alias("r"))
    return agg.select(*TRIAL, "training_iteration", "r.timestamp", "r.recall", "r.loss", "r.accuracy")


def prune_decisions(reports: DataFrame, metric: str = "recall", mode: str = "max", grace: int = 1,
                    factor: int = 3, max_t: int = 5) -> DataFrame:
    """Asynchronous successive halving, report by report, in arrival (timestamp) order.

    At a rung a report is stopped when its metric is strictly below the
    linearly interpolated ``1 - 1/factor`` quantile of the metrics that
    reached the same experiment and rung earlier; the first arrival continues
    and an undefined metric neither stops nor counts. ``min`` negates the
    metric. Reports at ``max_t`` or later stop with reason ``max_t``.

    The window spans one experiment's reports at one rung -- the size of a
    sweep, not of the data.
    """
    if mode not in ("max", "min"):
        raise ValueError("mode must be 'max' or 'min'")
    sign = 1.0 if mode == "max" else -1.0
    at = rung_reports(reports)
    levels = rungs(grace, factor, max_t)
    value = nan_to_null(F.col(metric).cast("double"))
    staged = at.where(F.col("training_iteration").isin(levels) | (F.col("training_iteration") >= max_t)) \
        .withColumn("metric", value).withColumn("_signed", F.col("metric") * F.lit(sign))
    earlier = Window.partitionBy("experiment", "training_iteration").orderBy("timestamp", "trial_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    q = 1.0 - 1.0 / factor
    is_rung = F.col("training_iteration") < max_t
    cutoff_signed = F.when(is_rung, F.percentile(F.col("_signed"), F.lit(q)).over(earlier))
    decided = staged.withColumn("_cut", cutoff_signed)
    stopped_rung = F.coalesce(F.col("_signed") < F.col("_cut"), F.lit(False))
    return decided.select(
        "experiment", "trial_id", F.col("training_iteration").cast("int").alias("iteration"), "metric",
        (F.col("_cut") * F.lit(sign)).alias("cutoff"),
        F.when(is_rung, stopped_rung).otherwise(F.lit(True)).alias("stopped"),
        F.when(~is_rung, F.lit("max_t")).when(stopped_rung, F.lit("rung")).alias("reason"))


def best_so_far(lines: DataFrame) -> DataFrame:
    """For each distinct report line, the sweep's best recall among lines stamped no later.

    Ties of the best value go to the earliest line, then the smallest trial
    id. The window spans one sweep's lines, ordered by timestamp.
    """
    distinct = lines.dropDuplicates()
    value = nan_to_null(F.col("recall"))
    frame = Window.partitionBy("experiment").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    best = F.min(F.when(value.isNotNull(), F.struct((-value).alias("neg"), F.col("timestamp").alias("ts"),
                                                      F.col("trial_id").alias("trial_id")))).over(frame)
    ranked = distinct.withColumn("_best", best)
    return ranked.select("experiment", "trial_id", "training_iteration",
                         F.timestamp_seconds(F.col("timestamp")).alias("reported_at"),
                         (-F.col("_best.neg")).alias("best_recall"), F.col("_best.trial_id").alias("best_trial_id"))


def best_trials(trials: DataFrame, metric: str = "recall", mode: str = "max", k: int = 1,
                by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Top ``k`` trials per group by a metric; missing or undefined metrics are skipped.

    Ties go to the smaller trial id. ``row_number() <= k`` becomes a
    window group limit, which keeps only k rows per group before the shuffle.
    """
    if mode not in ("max", "min"):
        raise ValueError("mode must be 'max' or 'min'")
    value = nan_to_null(F.col(metric).cast("double"))
    order = value.desc() if mode == "max" else value.asc()
    w = Window.partitionBy(*by).orderBy(order, F.col("trial_id").asc())
    ranked = trials.where(value.isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "trial_id", value.alias("value"),
                         "hidden_size", "dropout", "num_blocks", "num_heads", "num_layers")


def merge_exports(typed: DataFrame) -> DataFrame:
    """Stack typed export rows by name; copies across files become one row with ``files``."""
    keys = [c for c in typed.columns if c != "export_file"]
    merged = typed.groupBy(*keys).agg(F.countDistinct("export_file").cast("int").alias("files"))
    return merged.select("experiment_tag", "loss", "recall", "accuracy", "reported_at", "pid", "hidden_size",
                         "dropout", "num_blocks", "num_heads", "num_layers", "files")


def _same_number(a: Column, b: Column, rel: float) -> Column:
    a_nan = a.isNull() | F.isnan(a)
    b_nan = b.isNull() | F.isnan(b)
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return (a_nan & b_nan) | (~a_nan & ~b_nan & F.coalesce(close, F.lit(False)))


def reconcile(exports: DataFrame, lines: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Flag each export row against the raw report lines that share its timestamp and pid.

    ``exports`` holds the export's own columns plus ``_ts``, ``_pid``, raw
    metrics ``_loss``, ``_recall``, ``_accuracy`` (NaN kept) and typed
    parameters. Identical export rows are checked once and fanned back out,
    and when several lines match, the best verdict wins, then the smaller
    experiment and trial id.
    """
    keys = exports.columns
    distinct = exports.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    logs = lines.select(F.col("timestamp").alias("_ts"), F.col("pid").alias("_pid"), "experiment", "trial_id",
                        F.col("loss").alias("l_loss"), F.col("recall").alias("l_recall"),
                        F.col("accuracy").alias("l_accuracy"),
                        *[F.col(f"config.{p}").alias(f"l_{p}") for p in PARAMS]).dropDuplicates()
    cand = distinct.join(logs, ["_ts", "_pid"], "left")
    metrics_same = _same_number(F.col("_loss"), F.col("l_loss"), rel) & \
        _same_number(F.col("_recall"), F.col("l_recall"), rel) & \
        _same_number(F.col("_accuracy"), F.col("l_accuracy"), rel)

    def param_differs(p):
        a, b = F.col(p), F.col(f"l_{p}")
        if p == "dropout":
            return a.isNotNull() & b.isNotNull() & ~_same_number(a, b, rel)
        return a.isNotNull() & b.isNotNull() & (a != b)

    params_differ = F.lit(False)
    for p in PARAMS:
        params_differ = params_differ | param_differs(p)
    verdict = (F.when(F.col("experiment").isNull() & F.col("trial_id").isNull(), F.struct(F.lit(3).alias("rank"), F.lit("no_trial").alias("status")))
               .when(~metrics_same, F.struct(F.lit(2).alias("rank"), F.lit("metrics_differ").alias("status")))
               .when(params_differ, F.struct(F.lit(1).alias("rank"), F.lit("params_differ").alias("status")))
               .otherwise(F.struct(F.lit(0).alias("rank"), F.lit("match").alias("status"))))
    scored = cand.withColumn("_v", verdict)
    best = scored.groupBy(*keys, "_copies").agg(
        F.min(F.struct(F.col("_v.rank").alias("rank"), "experiment", "trial_id", F.col("_v.status").alias("status"))).alias("b"))
    fanned = best.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
    return fanned.select(*keys, F.col("b.experiment").alias("experiment"), F.col("b.trial_id").alias("trial_id"),
                         F.col("b.status").alias("status"))


def averaged_points(points: DataFrame) -> DataFrame:
    """Finite (x, y, z) points, repeats at one (x, y) averaged."""
    finite = points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
                          & ~F.isnan("x") & ~F.isnan("y") & ~F.isnan("z")
                          & (F.abs("x") != float("inf")) & (F.abs("y") != float("inf")) & (F.abs("z") != float("inf")))
    return finite.groupBy("x", "y").agg(F.avg("z").alias("z"))


# Upper bound on distinct (x, y) points carried with every grid cell.
MAX_SURFACE_POINTS = 200_000


def response_surface(points: DataFrame, n: int = 250, levels: int = 20) -> DataFrame:
    """Inverse-distance-weighted surface on an n x n grid, banded into levels.

    Points are averaged per (x, y) and gathered into one row (their number is
    the number of distinct settings tried, checked against a bound). The n
    grid rows come from a range spread over tasks, and that one bounded row is
    broadcast to them, so the points never cross a shuffle; the n cells of a
    grid row and their pairs with the points are generated inside its task and
    folded there, so only one partial row per cell is shuffled. Each cell
    averages z_i / d_i^2 over all points, with axes scaled to [0, 1] by their
    range; a cell on a point takes its value. The surface is checkpointed to the shared
    folder so the weighting runs once, then banded by its global range, which
    comes from a partial (map-side) min/max rather than a one-task window.
    """
    if n < 2 or levels < 1:
        raise ValueError("need n >= 2 and levels >= 1")
    spark = points.sparkSession
    pts = averaged_points(points)
    gathered = pts.agg(
        F.collect_list(F.struct("x", "y", "z")).alias("pts"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.count(F.lit(1)).alias("m"))
    checked = gathered.withColumn("pts", F.when(F.col("m") <= MAX_SURFACE_POINTS, F.col("pts")).otherwise(
        F.raise_error(F.lit("too many distinct points for a response surface")).cast(gathered.schema["pts"].dataType)))
    one = checked.where(F.col("m") > 0).select(F.lit(0).alias("_k"), "pts", "x0", "x1", "y0", "y1")
    step = float(n - 1)
    parts = max(1, min(64, n * n // 2000))
    rows = spark.range(0, n, 1, parts).select(F.col("id").cast("int").alias("ix"), F.lit(0).alias("_k"))
    grid = rows.join(F.broadcast(one), "_k").select(
        "pts", "x0", "x1", "y0", "y1", "ix", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("iy"))
    grid = grid.withColumn("x", F.col("x0") + (F.col("x1") - F.col("x0")) * F.col("ix") / step) \
        .withColumn("y", F.col("y0") + (F.col("y1") - F.col("y0")) * F.col("iy") / step)
    # One row per (cell, point) is streamed through generated code and folded
    # by a partial aggregate in the same task, so only one partial row per
    # cell reaches the shuffle.
    pairs = grid.select("ix", "iy", "x", "y", "x0", "x1", "y0", "y1", F.explode("pts").alias("p"))
    xr = F.col("x1") - F.col("x0")
    yr = F.col("y1") - F.col("y0")
    dx = F.when(xr > 0, (F.col("p.x") - F.col("x")) / xr).otherwise(F.lit(0.0))
    dy = F.when(yr > 0, (F.col("p.y") - F.col("y")) / yr).otherwise(F.lit(0.0))
    dists = pairs.select("ix", "iy", "x", "y", (dx * dx + dy * dy).alias("d"), F.col("p.z").alias("z"))
    # Points are distinct in (x, y), so at most one sits on a cell.
    surf = dists.groupBy("ix", "iy", "x", "y").agg(
        F.sum(F.when(F.col("d") > 0, F.col("z") / F.col("d"))).alias("num"),
        F.sum(F.when(F.col("d") > 0, 1.0 / F.col("d"))).alias("den"),
        F.max(F.when(F.col("d") == 0, F.col("z"))).alias("hit"))
    surf = surf.select("ix", "iy", "x", "y", F.coalesce(F.col("hit"), F.col("num") / F.col("den")).alias("z"))
    surf = surf.checkpoint(eager=True)
    bounds = surf.agg(F.min("z").alias("lo"), F.max("z").alias("hi")).withColumn("_k", F.lit(0))
    lo, hi = F.col("lo"), F.col("hi")
    band = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(levels), F.lit(1) + F.floor(F.lit(levels) * (F.col("z") - lo) / (hi - lo)).cast("int")))
    banded = surf.withColumn("_k", F.lit(0)).join(F.broadcast(bounds), "_k")
    return banded.select("ix", "iy", "x", "y", "z", band.cast("int").alias("band"))
