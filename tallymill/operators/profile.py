"""Column profiling for wide tables.

Columns are unpivoted and counted by value, so one scan and one pre-aggregated shuffle cover any number of columns.
Map-side aggregation reduces even a heavily skewed value to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from tallymill.functions.numbers import quoted
from tallymill.operators import quantiles
from tallymill.operators.columns import (
    melt,
    numeric_columns,
    require_columns,
    union_by_name,
    with_column_names,
)
from tallymill.operators.correlation import pairwise_correlations
from tallymill.operators.ordering import top_rows, with_running_total
from tallymill.sources.inline import create_inline_dataframe

_SKETCH_BITS = 14
_RANK_ACCURACY = 4000


def _group_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group columns by the SQL type to cast them to. Bigints are kept separate from doubles to avoid precision loss."""
    require_columns(df, columns)
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        data_type = df.schema[name].dataType
        sql_type = (
            "bigint"
            if isinstance(data_type, LongType)
            else "double" if isinstance(data_type, NumericType) else "string"
        )
        columns_by_type.setdefault(sql_type, []).append(name)
    return columns_by_type


def _numeric_value(sql_type: str) -> Column:
    return (
        (F.lit(None) if sql_type == "string" else F.col("value"))
        .cast("double")
        .alias("number")
    )


def _text_value(sql_type: str) -> Column:
    return (
        (F.col("value") if sql_type == "string" else F.lit(None))
        .cast("string")
        .alias("text")
    )


def compute_value_frequencies(
    df: DataFrame, columns: Sequence[str], keep_texts: bool = True
) -> DataFrame:
    """Return ``(column_name, number, text, frequency)`` for each distinct value.

    Every column has a row for null, whose frequency may be 0. If ``keep_texts`` is false, each string is shuffled as
    a 128-bit hash of its full value and reported as an empty string.
    """
    schema = "column_name string, number double, text string, frequency bigint"
    dfs = [
        create_inline_dataframe(
            df.sparkSession, [(name, None, None, 0) for name in columns], schema
        )
    ]
    for sql_type, names in _group_columns_by_type(df, columns).items():
        group_keys = [F.col("value")]
        if sql_type == "string" and not keep_texts:
            placeholder = F.when(F.col("value").isNotNull(), "").alias("value")
            group_keys = [
                placeholder,
                F.xxhash64("value"),
                F.xxhash64(F.lit(1), "value"),
            ]
        counts_df = (
            melt(df, names, sql_type)
            .groupBy("position", *group_keys)
            .agg(F.count("*").alias("frequency"))
        )
        dfs.append(
            with_column_names(
                counts_df.select(
                    "position",
                    _numeric_value(sql_type),
                    _text_value(sql_type),
                    "frequency",
                ),
                names,
            )
        )
    return union_by_name(dfs)


def compute_column_stats(frequencies_df: DataFrame) -> DataFrame:
    """Compute each column's counts, distinct string bytes and mode from the output of ``compute_value_frequencies``.

    The mode is the most frequent non-null value, with ties broken by the smallest value. ``tied_values`` is the
    number of values with that frequency.
    """
    is_non_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    by_frequency_df = frequencies_df.groupBy(
        "column_name", is_non_null.alias("present"), "frequency"
    ).agg(
        F.count("*").alias("tied_values"),
        F.min("number").alias("mode_number"),
        F.min("text").alias("mode_text"),
        F.sum(F.octet_length("text")).alias("text_bytes"),
    )
    is_non_null = F.col("present")
    row_count = F.col("frequency") * F.col("tied_values")
    stats_df = by_frequency_df.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_non_null, 0).otherwise(row_count)).alias("null_count"),
        F.sum(F.when(is_non_null, F.col("tied_values")).otherwise(0)).alias(
            "distinct_count"
        ),
        F.zeroifnull(F.sum("text_bytes")).alias("text_bytes"),
        F.max(
            F.when(
                is_non_null,
                F.struct("frequency", "tied_values", "mode_number", "mode_text"),
            )
        ).alias("top"),
    )
    mode_cols = {name: F.col(f"top.{name}") for name in ("mode_number", "mode_text")}
    mode_cols |= {
        name: F.zeroifnull(f"top.{name}") for name in ("frequency", "tied_values")
    }
    return stats_df.withColumns(mode_cols).drop("top")


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stats_df = compute_column_stats(compute_value_frequencies(df, columns))
    return stats_df.select(
        "column_name", "mode_number", "mode_text", "frequency", "tied_values"
    )


def audit_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind, null ratio and exact distinct count, ranked by null count."""
    name = F.col("column_name")
    audit_df = compute_column_stats(
        compute_value_frequencies(df, df.columns, keep_texts=False)
    ).select(
        name,
        F.array_position(F.lit(df.columns), name).cast("int").alias("position"),
        F.when(name.isin(numeric_columns(df)), "numeric")
        .otherwise("categorical")
        .alias("kind"),
        "row_count",
        "null_count",
        F.try_divide("null_count", "row_count").alias("null_ratio"),
        "distinct_count",
    )
    return top_rows(
        audit_df, [F.desc("null_count"), "position"], len(df.columns), "null_rank"
    )


def compute_approximate_profile(df: DataFrame) -> DataFrame:
    """Estimate quartiles and distinct counts with fixed-size sketches to avoid shuffling raw values.

    Distinct counts have a standard error of 0.8%; quartiles have a relative rank error of at most 1/4000.
    """
    schema = "position int, fingerprint bigint, number double"
    dfs = [
        create_inline_dataframe(
            df.sparkSession,
            [(index, None, None) for index in range(len(df.columns))],
            schema,
        )
    ]
    columns: list[str] = []
    for sql_type, names in _group_columns_by_type(df, df.columns).items():
        position = (F.col("position") + len(columns)).alias("position")
        values_df = melt(df, names, sql_type).dropna(subset=["value"])
        dfs.append(
            values_df.select(
                position,
                F.xxhash64("value").alias("fingerprint"),
                _numeric_value(sql_type),
            )
        )
        columns += names
    agg_exprs = (
        F.count("fingerprint").alias("value_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("fingerprint", _SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
        F.percentile_approx(
            "number", list(quantiles.QUARTILES.values()), _RANK_ACCURACY
        ).alias("quartiles"),
    )
    profile_df = with_column_names(
        union_by_name(dfs).groupBy("position").agg(*agg_exprs), columns
    )
    quartile_cols = {
        name: F.col("quartiles")[index]
        for index, name in enumerate(quantiles.QUARTILES)
    }
    return profile_df.withColumns(quartile_cols).drop("quartiles")


def _count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    doubles_df = df.selectExpr(
        *[f"double({name}) AS {name}" for name in map(quoted, columns)]
    )
    return compute_value_frequencies(doubles_df, columns).selectExpr(
        "column_name", "number AS value", "frequency"
    )


def compute_numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, null count, mean, sample standard deviation, min, max and exact quartiles."""
    return quantiles.summarise_counts(
        _count_numeric_values(df, columns), ["column_name"]
    )


def compute_outlier_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's midpoint quartiles, IQR fences and the number of outliers beyond each fence."""
    lower, upper = quantiles.iqr_fences()
    summary_df = quantiles.group_with_summary(
        _count_numeric_values(df, columns), ["column_name"], "midpoint"
    ).agg(
        quantiles.count_rows_where(F.col("value") < lower).alias("below_count"),
        quantiles.count_rows_where(F.col("value") > upper).alias("above_count"),
    )
    stat_cols = (
        "q1",
        "q3",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        "below_count",
        "above_count",
    )
    return summary_df.select("column_name", "value_count", *stat_cols)


def get_frequency_extremes(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most and least frequent non-null values of each column, ranked among all its values."""
    counts_df = (
        melt(df, columns, "string")
        .dropna()
        .groupBy("position", F.col("value").alias("level"))
        .count()
    )
    counts_df = with_column_names(counts_df, columns)
    order_by = [F.desc("count"), "level"]
    ranked_df = with_running_total(
        counts_df, ["column_name"], order_by, F.lit(1), "rank", level_count=F.lit(1)
    )
    extremes_df = ranked_df.filter(
        (F.col("rank") <= n) | (F.col("rank") > F.col("level_count") - n)
    )
    return extremes_df.selectExpr(
        "column_name", "level", "count AS frequency", "int(rank)", "int(level_count)"
    )


def screen_columns(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    num_sparse: int = 5,
    max_correlation: float = 0.85,
) -> list[tuple[str, int, str, str | None]]:
    """Screen columns for feature selection, returning ``(name, null_count, status, collinear_with)`` for each.

    The first matching status applies: 'target', 'sparse' (among the ``num_sparse`` columns with the most nulls),
    'constant', 'collinear' (with a retained numeric column that sorts earlier by name), 'keep'.
    """
    frequencies_df = compute_value_frequencies(df, columns, keep_texts=False)
    stats = {
        row.column_name: row for row in compute_column_stats(frequencies_df).collect()
    }
    features = sorted(set(columns) - {target})
    statuses = {
        name: "constant" if stats[name].distinct_count < 2 else "keep"
        for name in features
    }
    statuses |= dict.fromkeys(
        sorted(features, key=lambda name: -stats[name].null_count)[:num_sparse],
        "sparse",
    )
    statuses[target] = "target"

    numeric_features = sorted(
        name for name in numeric_columns(df) if statuses.get(name) == "keep"
    )
    collinear_with = {}
    for earlier, later, _, correlation in pairwise_correlations(df, numeric_features):
        if (
            statuses[earlier] == statuses[later] == "keep"
            and abs(correlation or 0) > max_correlation
        ):
            statuses[later], collinear_with[later] = "collinear", earlier
    return [
        (name, stats[name].null_count, statuses[name], collinear_with.get(name))
        for name in columns
    ]
