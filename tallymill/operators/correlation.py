"""Correlations between numeric columns, in long format with one row per column pair."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import batch_to_matrix, with_positional_names
from tallymill.functions.numbers import quoted
from tallymill.operators.moments import drop_incomplete_rows
from tallymill.operators.parallel import reduce_partitions


def group_correlations(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute Pearson correlations over each group's complete rows. Pairs with a constant column get null."""
    pair_structs = []
    for a, b in itertools.combinations(sorted(columns), 2):
        x, y = quoted(a), quoted(b)
        correlation = F.expr(
            f"greatest(-1, least(1, covar_pop({x}, {y}) / stddev_pop({x}) / stddev_pop({y})))"
        )
        safe_corr = F.when(
            F.expr(f"max({x}) > min({x}) AND max({y}) > min({y})"), correlation
        )
        pair_structs.append(
            F.struct(
                F.lit(a).alias("variable_a"),
                F.lit(b).alias("variable_b"),
                safe_corr.alias("correlation"),
            )
        )
    grouped = drop_incomplete_rows(df, columns).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("rows"), F.array(*pair_structs).alias("cells")
    ).select(*group_cols, "rows", F.inline("cells"))


def _pair_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch's pairwise count, mean, minimum, maximum, and centred sums of squares and cross products.

    Each statistic is a matrix whose entry (i, j) describes column i over the rows where both i and j are non-null.
    """
    for batch in batches:
        values = batch_to_matrix(batch)
        not_null = ~np.isnan(values)
        shift = np.array(
            [
                np.median(column[valid]) if valid.any() else 0
                for column, valid in zip(values.T, not_null.T)
            ]
        )
        shifted = np.where(not_null, values - shift, 0)
        mask = not_null.astype(float)
        count, sums = mask.T @ mask, shifted.T @ mask
        mean = sums / np.maximum(count, 1)
        mins, maxs = np.empty((2, *count.shape))
        for j, valid in enumerate(not_null.T):
            rows = values[valid]
            mins[:, j], maxs[:, j] = np.fmin.reduce(
                rows, initial=np.inf
            ), np.fmax.reduce(rows, initial=-np.inf)
        squares = (shifted**2).T @ mask - sums * mean
        products = shifted.T @ shifted - sums * mean.T
        yield count, mean + shift[:, None], mins, maxs, squares, products


def _merge_pair_summaries(left: tuple, right: tuple) -> tuple:
    count_a, mean_a, min_a, max_a, squares_a, products_a = left
    count_b, mean_b, min_b, max_b, squares_b, products_b = right
    count, delta = count_a + count_b, mean_b - mean_a
    weight_b = count_b / np.maximum(count, 1)
    squares = squares_a + squares_b + delta * delta * count_a * weight_b
    products = products_a + products_b + delta * delta.T * count_a * weight_b
    return (
        count,
        mean_a + delta * weight_b,
        np.minimum(min_a, min_b),
        np.maximum(max_a, max_b),
        squares,
        products,
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, str, int, float | None]]:
    """Return ``(a, b, rows, correlation)`` for each column pair a < b, using the rows where both are non-null.

    All pairs are computed in a single scan. The correlation is None if either column is constant on those rows.
    """
    columns = sorted(columns)
    pairs = list(itertools.combinations(range(len(columns)), 2))
    numeric_df = with_positional_names(
        df.selectExpr(*[f"double({quoted(name)})" for name in columns])
    )
    summary = (
        reduce_partitions(numeric_df, _pair_summaries, _merge_pair_summaries)
        if pairs
        else None
    )
    if summary is None:
        return [(columns[i], columns[j], 0, None) for i, j in pairs]
    count, _, mins, maxs, squares, products = summary
    has_variance = (maxs > mins) & (squares > 0)

    def compute_correlation(i: int, j: int) -> float | None:
        if not (has_variance[i, j] and has_variance[j, i]):
            return None
        return float(
            np.clip(products[i, j] / math.sqrt(squares[i, j] * squares[j, i]), -1, 1)
        )

    return [
        (columns[i], columns[j], int(count[i, j]), compute_correlation(i, j))
        for i, j in pairs
    ]
