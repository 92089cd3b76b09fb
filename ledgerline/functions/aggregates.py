"""Aggregation primitives as Spark aggregate expressions.

Each function returns an aggregate ``Column`` usable inside one
``groupBy(...).agg(...)`` call, so many features share one shuffle with
partial aggregation on the map side. Primitives that need value counts
(entropy, most-common lists) have helpers that pre-aggregate per
``(group, value)`` first, which collapses a hot group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import clock_micros, seconds_between
from ledgerline.operators.ordered import date_order_key


def as_double(c: Column) -> Column:
    """Cast to double with NaN treated as null (Spark aggregates do not skip NaN)."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def without_nan(c: Column) -> Column:
    """A numeric column of the same type with NaN treated as null."""
    return F.when(~F.isnan(c), c)


def max_(c: Column) -> Column:
    return F.max(without_nan(c))


def min_(c: Column) -> Column:
    return F.min(without_nan(c))


def mean(c: Column) -> Column:
    return F.avg(as_double(c))


def count_rows(key: Column) -> Column:
    return F.count(key)


def sum_or_zero(c: Column) -> Column:
    """Sum of non-null values, 0 when there are none (the input type's zero)."""
    return F.coalesce(F.sum(without_nan(c)), F.lit(0))


def std(c: Column) -> Column:
    """Sample standard deviation; null below two values."""
    return F.stddev_samp(as_double(c))


def var_pop(c: Column) -> Column:
    return F.var_pop(as_double(c))


def skew(c: Column) -> Column:
    """Bias-corrected (adjusted Fisher-Pearson) skewness.

    ``g1 * sqrt(n (n - 1)) / (n - 2)`` with Spark's population skewness
    ``g1``; null below three values and 0 when all values are equal.
    """
    x = as_double(c)
    n = F.count(x).cast("double")
    adjusted = F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(F.max(x) == F.min(x), F.lit(0.0)).otherwise(adjusted)


def median(c: Column) -> Column:
    """Exact median (mean of the two middle values for an even count).

    Spark keeps a count per distinct value in the buffer, so the memory of
    one group is bounded by its distinct values, not its rows.
    """
    return F.median(as_double(c))


def percent_true(b: Column) -> Column:
    """Share of true values; null counts as false."""
    return F.avg(F.coalesce(b, F.lit(False)).cast("double"))


def num_true(b: Column) -> Column:
    return F.count_if(b)


def any_true(b: Column) -> Column:
    return F.bool_or(b)


def all_true(b: Column) -> Column:
    return F.bool_and(b)


def num_unique(c: Column) -> Column:
    """Exact count of distinct non-null values.

    ``size(collect_set)`` keeps every distinct count in one shuffle; it is
    meant for categorical columns whose domains are small.
    """
    return F.size(F.collect_set(c)).cast("long")


def mode(c: Column) -> Column:
    """Most frequent non-null value; ties go to the smallest value."""
    return F.mode(c, deterministic=True)


def first(c: Column, time: Column, key: Column) -> Column:
    """Value on the earliest ``(time, key)`` row (rows with null time are skipped)."""
    return F.min_by(c, date_order_key(time, key))


def last(c: Column, time: Column, key: Column) -> Column:
    """Value on the latest ``(time, key)`` row (rows with null time are skipped)."""
    return F.max_by(c, date_order_key(time, key))


def trend(y: Column, time: Column) -> Column:
    """Least-squares slope of ``y`` per day of ``time``; null below three points."""
    x = clock_micros(time).cast("double") / F.lit(86_400_000_000)
    yd = as_double(y)
    return F.when(F.regr_count(yd, x) >= 3, F.regr_slope(yd, x))


def avg_time_between(time: Column) -> Column:
    """Mean gap in seconds between consecutive dated rows; null below two rows."""
    span = seconds_between(F.min(time), F.max(time))
    n = F.count(time)
    return F.when(n >= 2, span / (n - 1).cast("double"))


def count_greater_than(c: Column, bound) -> Column:
    return F.count_if(c > F.lit(bound))


def count_less_than(c: Column, bound) -> Column:
    return F.count_if(c < F.lit(bound))


def count_inside_range(c: Column, low, high) -> Column:
    return F.count_if((c >= F.lit(low)) & (c <= F.lit(high)))


def count_outside_range(c: Column, low, high) -> Column:
    return F.count_if((c < F.lit(low)) | (c > F.lit(high)))


# ------------------------------------------------ value-count based primitives


def value_counts(df: DataFrame, keys: Sequence[str], value: Column, name: str = "value") -> DataFrame:
    """Rows per ``(keys, value)``, null values included as their own group."""
    return df.groupBy(*keys, value.alias(name)).agg(F.count(F.lit(1)).alias("_n"))


def entropy_of_counts(value: Column, rows: Column) -> Column:
    """Shannon entropy in nats over one row per distinct value: ``ln n - sum(c ln c) / n``; null without values."""
    c = F.when(value.isNotNull(), rows)
    n = F.sum(c).cast("double")
    return F.when(n > 0, F.log(n) - F.sum(c * F.log(c.cast("double"))) / n)


def mode_of_counts(value: Column, rows: Column) -> Column:
    """Most frequent non-null value over one row per distinct value; ties go to the smallest."""
    return F.min(F.when(value.isNotNull(), F.struct((-rows).alias("n"), value.alias("value"))))["value"]


def entropy_from_counts(counts: DataFrame, keys: Sequence[str], value: str = "value", out: str = "entropy") -> DataFrame:
    """Shannon entropy in nats over the non-null values of each group."""
    return counts.groupBy(*keys).agg(entropy_of_counts(F.col(value), F.col("_n")).alias(out))


def most_common_from_counts(
    counts: DataFrame, keys: Sequence[str], n: int = 3, value: str = "value", prefix: str = "value_"
) -> DataFrame:
    """The ``n`` most frequent non-null values per group, ties to the smaller value.

    Each group's distinct values are gathered as (-count, value) pairs and
    sorted; the list is bounded by the value domain, not the row count.
    """
    pair = F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    ranked = counts.groupBy(*keys).agg(F.sort_array(F.collect_list(pair)).alias("_top"))
    return ranked.select(
        *keys, *[F.try_element_at("_top", F.lit(i + 1)).getField("v").alias(f"{prefix}{i + 1}") for i in range(n)]
    )
