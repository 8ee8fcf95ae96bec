"""Column -> Column building blocks.

Everything here is a built-in Spark SQL expression, so it runs inside the JVM
(higher-order array functions are interpreted, the rest is code-generated).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: str | int, *keys) -> Column:
    """A repeatable draw in [0, 1) from ``md5("seed:key1:key2...")``.

    The value depends only on the seed and the row's key, never on how the
    data is partitioned, so samples, splits and shuffles are repeatable on any
    cluster size. The same expression is available in DuckDB, which lets the
    tests state sampling results exactly.
    """
    parts = [F.lit(str(seed))]
    for key in keys:
        parts.append(F.lit(":"))
        parts.append(key.cast("string") if isinstance(key, Column) else F.lit(str(key)))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def first_argmax(scores: Column) -> Column:
    """Zero-based position of the first largest value; NaN counts as largest.

    Spark orders NaN above every number and treats NaN as equal to NaN, so
    ``array_max`` picks the NaN and ``array_position`` finds its first copy.
    An empty or null array gives null.
    """
    return (F.array_position(scores, F.array_max(scores)) - F.lit(1)).cast("bigint")


def has_nan(values: Column) -> Column:
    return F.exists(values, lambda v: F.isnan(v))


def has_bad_value(values: Column) -> Column:
    """True when any element is null or NaN."""
    return F.exists(values, lambda v: v.isNull() | F.isnan(v))


def first_bad_position(values: Column) -> Column:
    """Zero-based position of the first null or NaN element, else null."""
    flags = F.transform(values, lambda v: v.isNull() | F.isnan(v))
    pos = F.array_position(flags, F.lit(True))
    return F.when(pos > 0, (pos - 1).cast("int"))


def log_sum_exp(scores: Column) -> Column:
    """log(sum(exp(z))) computed as m + log(sum(exp(z - m))), m = max(z)."""
    zmax = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0).cast("double"), lambda acc, v: acc + F.exp(v - zmax))
    return zmax + F.log(total)


def row_cross_entropy(scores: Column, target: Column) -> Column:
    """Cross-entropy of raw scores against a zero-based class index."""
    return log_sum_exp(scores) - F.element_at(scores, (target + F.lit(1)).cast("int"))


def pad_right(values: Column, length: int, fill=0.0, element_type: str = "float") -> Column:
    """Zeros on the right up to ``length``; longer arrays are cut to ``length``."""
    if length < 0:
        raise ValueError("length must be non-negative")
    filler = F.array_repeat(F.lit(fill).cast(element_type), F.greatest(F.lit(length) - F.size(values), F.lit(0)))
    return F.slice(F.concat(values, filler), 1, length)


def dot(values: Column, weights: Column) -> Column:
    """Sum of element-wise products in double precision."""
    return F.aggregate(
        F.zip_with(values, weights, lambda x, w: x.cast("double") * w.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def integral_label(value: Column) -> Column:
    """A numeric label as BIGINT when it is a whole number, else null."""
    as_double = value.cast("double")
    return F.when(
        as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double)),
        as_double.cast("bigint"),
    )


def exact_label(value: Column) -> Column:
    """A numeric label as BIGINT; a fractional or NaN label raises an error."""
    as_double = value.cast("double")
    return F.when(as_double.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.when(
            ~F.isnan(as_double) & (as_double == F.floor(as_double)), as_double.cast("bigint")
        ).otherwise(F.raise_error(F.concat(F.lit("label is not a whole number: "), value.cast("string"))).cast("bigint"))
    )
