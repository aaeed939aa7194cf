"""Column utilities and row filters. Unknown column names raise an error, even where Spark would ignore them."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tallymill.functions.numbers import quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.drop(*names)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them to the declared types."""
    return df.select(
        *[
            F.col(quoted(field.name)).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, this library's only representation of a missing number."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    if not float_cols:
        return df
    nullify_template = "IF(abs({0}) < double('Infinity'), {0}, NULL) AS {0}"
    return df.selectExpr(
        *[
            (nullify_template if name in float_cols else "{0}").format(quoted(name))
            for name in df.columns
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def melt(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot to one row per cell, with its 0-based ``position`` in ``columns`` and ``value`` cast to ``dtype``.

    Grouping by position is cheaper than grouping by name. Use ``with_column_names`` to restore names after aggregating.
    """
    values = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    return df.selectExpr(f"array({values}) AS cells").select(
        F.posexplode_outer("cells").alias("position", "value")
    )


def with_column_names(melted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``position`` column produced by ``melt`` with ``column_name``."""
    return melted_df.select(
        F.lit(list(columns))[F.col("position")].alias("column_name"), "*"
    ).drop("position")


def filter_by_ranges(
    df: DataFrame, ranges: Sequence[tuple[str, float, float]], inclusive: bool = True
) -> DataFrame:
    """Keep rows within every ``(column, low, high)`` range. Nulls are treated as out of range."""
    require_columns(df, [name for name, _, _ in ranges])
    compare = operator.le if inclusive else operator.lt
    for name, low, high in ranges:
        value = F.col(quoted(name))
        df = df.filter(compare(F.lit(low), value) & compare(value, F.lit(high)))
    return df


def filter_by_rules(
    df: DataFrame, rules: Mapping[str, Column], keep: str = "all"
) -> DataFrame:
    """Keep rows that pass ``"all"`` or ``"any"`` of the named rules, listing their failures in ``failed_rules``.

    A rule that evaluates to null counts as failed.
    """
    allowed_failures = {"all": 0, "any": len(rules) - 1}
    if keep not in allowed_failures:
        raise ValueError("keep must be 'all' or 'any'")
    failures = [F.when(rule, None).otherwise(name) for name, rule in rules.items()]
    checked_df = df.withColumn("failed_rules", F.array_compact(F.array(*failures)))
    return checked_df.filter(F.size("failed_rules") <= allowed_failures[keep])
