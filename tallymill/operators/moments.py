"""Single-pass means and centred cross products: the sufficient statistics for this library's linear models and PCA."""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import batch_to_matrix, with_positional_names
from tallymill.functions.numbers import quoted
from tallymill.operators.parallel import reduce_partitions

# Up to this many columns, the aggregates for all cross products still fit Spark's whole-stage code generation.
_MAX_CODEGEN_COLUMNS = 5

# Row count, means, minima, maxima and the scatter matrix (centred cross products).
Summary = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def merge_summaries(left: Summary, right: Summary) -> Summary:
    """Merge two summaries without computing raw sums of squares (Chan, Golub and LeVeque, 1979)."""
    (count_a, mean_a, min_a, max_a, scatter_a), (
        count_b,
        mean_b,
        min_b,
        max_b,
        scatter_b,
    ) = (left, right)
    if not count_a or not count_b:
        return left if count_a else right
    count, delta = count_a + count_b, mean_b - mean_a
    scatter = (
        scatter_a + scatter_b + np.outer(delta, delta) * (count_a * count_b / count)
    )
    return (
        count,
        mean_a + delta * (count_b / count),
        np.minimum(min_a, min_b),
        np.maximum(max_a, max_b),
        scatter,
    )


def _clear_rounding_noise(
    count: int,
    mean: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    scatter: np.ndarray,
) -> Summary:
    """Remove floating-point error from the means and scatter entries of constant columns."""
    has_variance = maxs > mins
    return (
        count,
        np.where(has_variance, mean, mins),
        mins,
        maxs,
        scatter * np.outer(has_variance, has_variance),
    )


def summary_from_row(row: Mapping) -> Summary:
    """Convert a ``group_moments`` result row to a ``Summary``."""
    num_cols = len(row["mean"])
    scatter = np.zeros((num_cols, num_cols))
    scatter[np.tril_indices(num_cols)] = np.array(row["covariance"]) * row["rows"]
    scatter += np.tril(scatter, -1).T
    return _clear_rounding_noise(
        row["rows"],
        np.array(row["mean"]),
        np.array(row["low"]),
        np.array(row["high"]),
        scatter,
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for linear models over ``columns``. ``scatter`` holds the centred cross products."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        return cls(
            columns,
            0,
            *np.zeros((3, len(columns))),
            np.zeros((len(columns), len(columns))),
        )

    @classmethod
    def pooled(cls, columns: Sequence[str], parts: Iterable["Moments"]) -> "Moments":
        summaries = [
            (part.count, part.mean, part.low, part.high, part.scatter) for part in parts
        ]
        return (
            cls(columns, *functools.reduce(merge_summaries, summaries))
            if summaries
            else cls.empty(columns)
        )

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.scatter) > 0

    def select(self, columns: Sequence[str]) -> "Moments":
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            columns,
            self.count,
            self.mean[idx],
            self.low[idx],
            self.high[idx],
            self.scatter[np.ix_(idx, idx)],
        )

    def without_constants(self) -> "Moments":
        return self.select(
            [
                name
                for name, has_variance in zip(self.columns, self.varies)
                if has_variance
            ]
        )

    def deviation(self, sample: bool) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / max(self.count - sample, 1))

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 for entries involving a constant column."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), 1)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def group_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute moments of a few columns over each group's complete rows. Unpack results with ``summary_from_row``."""
    return (
        drop_incomplete_rows(df, columns)
        .groupBy(*group_cols)
        .agg(*_moment_aggregates(columns, np.zeros(len(columns))))
    )


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all rows with no nulls in ``columns``."""
    if len(columns) > _MAX_CODEGEN_COLUMNS:
        return Moments.pooled(columns, fold_moments(df, columns, F.lit(0)).values())
    complete_df = drop_incomplete_rows(df, columns)
    row = complete_df.agg(
        *_moment_aggregates(columns, _get_reference_row(complete_df, columns))
    ).first()
    return (
        Moments(columns, *summary_from_row(row))
        if row["rows"]
        else Moments.empty(columns)
    )


def fold_moments(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> dict[int, Moments]:
    """Compute moments over the complete rows of each non-empty fold. Intended for few folds and many columns.

    Dozens of columns produce hundreds of cross products. One matrix multiplication per Arrow batch computes them much
    faster than a separate Spark aggregate for each.
    """
    complete_df = drop_incomplete_rows(df, columns)
    shift = _get_reference_row(complete_df, columns)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[int, Summary]]:
        for batch in batches:
            matrix = batch_to_matrix(batch)
            for fold_id in np.unique(matrix[:, 0]):
                block = matrix[matrix[:, 0] == fold_id, 1:]
                shifted = block - shift
                mean = shifted.mean(axis=0)
                shifted -= mean
                yield {
                    int(fold_id): (
                        len(block),
                        mean,
                        block.min(axis=0),
                        block.max(axis=0),
                        shifted.T @ shifted,
                    )
                }

    def merge_by_fold(
        left: dict[int, Summary], right: dict[int, Summary]
    ) -> dict[int, Summary]:
        return left | {
            key: merge_summaries(left[key], part) if key in left else part
            for key, part in right.items()
        }

    numeric_df = with_positional_names(
        complete_df.withColumn("_fold", fold).selectExpr("_fold", *_as_doubles(columns))
    )
    summaries = reduce_partitions(numeric_df, summarise_batches, merge_by_fold) or {}
    return {
        fold_id: Moments(
            columns, *_clear_rounding_noise(count, mean + shift, *other_stats)
        )
        for fold_id, (count, mean, *other_stats) in sorted(summaries.items())
    }


def _as_doubles(columns: Sequence[str]) -> list[str]:
    return [f"double({quoted(name)})" for name in columns]


def _get_reference_row(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return an arbitrary row to subtract, so partial means of large, near-constant values keep their precision."""
    return np.array(
        df.selectExpr(*_as_doubles(columns)).first() or [0.0] * len(columns)
    )


def _moment_aggregates(columns: Sequence[str], shift: np.ndarray) -> list[Column]:
    values = _as_doubles(columns)
    shifted = [f"{value} - {offset}D" for value, offset in zip(values, shift.tolist())]
    exprs_by_stat = {
        "mean": [f"avg({value})" for value in values],
        "low": [f"min({value})" for value in values],
        "high": [f"max({value})" for value in values],
        "covariance": [
            f"covar_pop({shifted[i]}, {shifted[j]})"
            for i, j in zip(*np.tril_indices(len(values)))
        ],
    }
    agg_exprs = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in exprs_by_stat.items()
    ]
    return [F.count("*").alias("rows"), *agg_exprs]
