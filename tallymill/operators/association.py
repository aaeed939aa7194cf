"""Pairwise association measures for numeric and categorical columns."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import quoted
from tallymill.operators.columns import categorical_columns, numeric_columns
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.operators.moments import Moments, moments
from tallymill.operators.tiles import suffixed
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

_LEVELS_TYPE = "array<struct<_high: bigint, _low: bigint>>"
_ASSOCIATION_SCHEMA = (
    "column_a string, column_b string, measure string, association double"
)


@dataclass(frozen=True)
class _CategoryStats:
    """A categorical column's cardinality and the between-group sum of squares of each numeric column."""

    name: str
    levels: int = 0
    between: Sequence[float] = ()


def association_matrix(df: DataFrame) -> DataFrame:
    """Compute Pearson's r, Cramer's V or the correlation ratio for each pair of columns, depending on their types.

    String columns are categorical, with null as its own level; numeric nulls count as 0. A constant column gives 0.
    Each level is encoded as a 128-bit hash of its column and exact value, so that long strings are never shuffled.
    """
    numeric_cols = sorted(numeric_columns(df))
    categorical_cols = sorted(categorical_columns(df))
    fingerprints = ", ".join(
        f"struct(xxhash64({position}, {name}), xxhash64({-1 - position}, {name}))"
        for position, name in enumerate(map(quoted, categorical_cols))
    )
    filled_exprs = [
        f"coalesce(double({name}), 0) AS {name}" for name in map(quoted, numeric_cols)
    ]
    rows = durable(
        df.selectExpr(
            *filled_exprs, f"CAST(array({fingerprints}) AS {_LEVELS_TYPE}) AS _levels"
        )
    )

    overall = (
        moments(rows, numeric_cols)
        if numeric_cols
        else replace(Moments.empty(numeric_cols), count=rows.count())
    )
    levels = durable(_level_totals(rows, overall))
    categories = _collect_category_stats(levels, categorical_cols)
    associations = itertools.chain(
        _pearson(overall),
        _cramers_v(categories, _phi_squared(rows, levels, overall.count)),
        _correlation_ratios(categories, overall),
    )
    return create_inline_dataframe(df.sparkSession, associations, _ASSOCIATION_SCHEMA)


def _level_totals(df: DataFrame, overall: Moments) -> DataFrame:
    """Aggregate each level's row count (``rows``) and summed deviations from each overall mean (``excess``)."""
    sums = ", ".join(
        f"sum({quoted(name)} - {mean}D)"
        for name, mean in zip(overall.columns, overall.mean.tolist())
    )
    exploded = df.select("*", F.posexplode("_levels").alias("_column", "_level"))
    by_level = exploded.groupBy("_column", "_level._high", "_level._low")
    return by_level.agg(
        F.count("*").alias("rows"),
        F.expr(f"CAST(array({sums}) AS array<double>) AS excess"),
    )


def _collect_category_stats(
    levels: DataFrame, names: Sequence[str]
) -> list[_CategoryStats]:
    exploded = levels.select(
        "_column", "rows", F.posexplode_outer("excess").alias("number", "excess")
    )
    totals = exploded.groupBy("_column", "number").agg(
        F.count("*").alias("levels"),
        F.sum(F.col("excess") * F.col("excess") / F.col("rows")).alias("between"),
    )
    categories = [_CategoryStats(name) for name in names]
    for position, group in itertools.groupby(
        sorted(totals.collect()), lambda row: row["_column"]
    ):
        rows = list(group)
        categories[position] = _CategoryStats(
            names[position], rows[0].levels, [row.between for row in rows]
        )
    return categories


def _phi_squared(
    df: DataFrame, levels: DataFrame, count: int
) -> dict[tuple[int, int], float]:
    """Compute chi-squared divided by the row count for each pair of categorical columns.

    Only non-empty contingency table cells are needed. An empty cell contributes its expected count, so together the
    empty cells contribute the row count minus the expected counts of the non-empty cells.
    """
    exploded = df.select("_levels", F.posexplode("_levels").alias("_column", "_level"))
    later_levels = F.slice("_levels", F.col("_column") + 2, F.size("_levels"))
    pairs = exploded.select("_level.*", F.inline(later_levels)).toDF(
        "_high_a", "_low_a", "_high_b", "_low_b"
    )
    cells = pairs.groupBy(*pairs.columns).count()
    marginals = Lookup.measured(levels.select("_column", "_high", "_low", "rows"))
    if not marginals.is_small:
        cells = durable(cells)
    for suffix in ("_a", "_b"):
        join_keys = ["_high" + suffix, "_low" + suffix]
        cells = lookup_join(
            cells, replace(marginals, rows=suffixed(marginals.rows, suffix)), join_keys
        )
    marginal_product = F.col("rows_a").cast("double") * F.col("rows_b")
    expected = marginal_product / count
    sums = cells.groupBy("_column_a", "_column_b").agg(
        F.sum((F.col("count") - expected) ** 2 / expected), F.sum(marginal_product)
    )
    return {
        (a, b): chi2 / count + (count**2 - product_sum) / count**2
        for a, b, chi2, product_sum in sums.collect()
    }


def _pearson(overall: Moments) -> Iterator[tuple]:
    correlation = overall.correlation()
    for (i, a), (j, b) in itertools.combinations(enumerate(overall.columns), 2):
        yield a, b, "pearson", correlation[i, j]


def _cramers_v(
    categories: Sequence[_CategoryStats], phi_squared: dict[tuple[int, int], float]
) -> Iterator[tuple]:
    for (i, a), (j, b) in itertools.combinations(enumerate(categories), 2):
        min_dof = min(a.levels, b.levels) - 1
        yield a.name, b.name, "cramers_v", (
            _sqrt_clamped_ratio(phi_squared[i, j], min_dof) if min_dof > 0 else 0.0
        )


def _correlation_ratios(
    categories: Sequence[_CategoryStats], overall: Moments
) -> Iterator[tuple]:
    for category, (i, numeric_col) in itertools.product(
        categories, enumerate(overall.columns)
    ):
        both_vary = category.levels > 1 and overall.varies[i]
        ratio = (
            _sqrt_clamped_ratio(category.between[i], overall.scatter[i, i])
            if both_vary
            else 0.0
        )
        yield *sorted((category.name, numeric_col)), "correlation_ratio", ratio


def _sqrt_clamped_ratio(numerator: float, denominator: float) -> float:
    return math.sqrt(min(max(numerator / denominator, 0), 1))
