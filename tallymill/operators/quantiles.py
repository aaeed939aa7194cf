"""Exact quartiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead counts the
values, computes a distributed cumulative sum of the counts, and selects the values at the quartile positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import with_running_total
from tallymill.sources.scratch import durable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` per group."""
    values_df = df.select(*group_cols, value.cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )
    return values_df.groupBy(*group_cols, "value").agg(F.count("*").alias("frequency"))


def summarise_counts(
    counts_df: DataFrame, group_cols: Sequence[str], rule: str = "linear"
) -> DataFrame:
    """Compute per-group ``value_count``, ``null_count``, ``mean``, sample ``stddev``, min, max and quartiles from counts.

    A quartile lies at 0-based position q * (n - 1). Between two values, the ``"linear"`` rule interpolates and the
    ``"midpoint"`` rule takes their mean.
    """
    if rule not in ("linear", "midpoint"):
        raise ValueError("rule must be 'linear' or 'midpoint'")
    value = F.col("value")
    frequency = F.col("frequency")
    non_null_count = F.when(value.isNotNull(), frequency).otherwise(0)
    cumulative_df = with_running_total(
        counts_df,
        group_cols,
        [value],
        non_null_count,
        "_through",
        _rows=non_null_count,
        _sum=value * frequency,
    )

    def compute_quartile(probability: float) -> Column:
        position = (F.col("_rows") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("_through") > round_fn(position), value))
            for round_fn in (F.floor, F.ceil)
        )
        if rule == "midpoint":
            return (lower + upper) / 2
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    mean = F.try_divide("_sum", "_rows")
    has_variance = F.max(value) > F.min(value)
    sum_of_squares = F.when(
        has_variance, F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(non_null_count).alias("value_count"),
        F.sum(frequency - non_null_count).alias("null_count"),
        F.when(has_variance, F.max(mean)).otherwise(F.min(value)).alias("mean"),
        F.when(
            F.sum(non_null_count) > 1,
            F.sqrt(sum_of_squares / (F.sum(non_null_count) - 1)),
        ).alias("stddev"),
        F.min(value).alias("minimum"),
        *[
            compute_quartile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("maximum"),
    )


def group_with_summary(
    counts_df: DataFrame, group_cols: Sequence[str], rule: str = "linear"
) -> GroupedData:
    """Join value counts to their summary statistics and group by them, for dependent aggregates such as outlier counts.

    Group keys must not be null.
    """
    counts_df = durable(counts_df)
    summary_df = summarise_counts(counts_df, group_cols, rule)
    return lookup_join(counts_df, summary_df, group_cols, "left").groupBy(
        *summary_df.columns
    )


def count_rows_where(condition: Column) -> Column:
    """Count the source rows that match ``condition`` by summing their frequencies."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def iqr_fences() -> tuple[Column, Column]:
    """Return the lower and upper IQR fences of a summary row."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin
