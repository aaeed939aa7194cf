"""Significance tests computed from per-group summary statistics aggregated in Spark."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import distributions
from tallymill.functions.distributions import MIN_P_VALUE, StudentisedRange
from tallymill.operators import quantiles
from tallymill.operators.ordering import with_running_total
from tallymill.operators.parallel import map_summaries
from tallymill.operators.tiles import matrix_cells
from tallymill.sources.scratch import durable


@dataclass(frozen=True)
class Anova:
    """One-way ANOVA result. ``groups`` holds the row count (``rows``) and ``mean`` of each ``level``."""

    groups: DataFrame
    group_count: int
    row_count: int
    ss_between: float
    ss_within: float

    @property
    def df_between(self) -> int:
        return self.group_count - 1

    @property
    def df_within(self) -> int:
        return self.row_count - self.group_count

    @property
    def f_statistic(self) -> float | None:
        """The F statistic, or None if there are fewer than two groups or no within-group variance."""
        if self.group_count < 2 or not self.ss_within:
            return None
        return (self.ss_between / self.df_between) / (self.ss_within / self.df_within)

    @property
    def p_value(self) -> float | None:
        if self.f_statistic is None:
            return None
        return max(
            distributions.f_upper_tail(
                self.f_statistic, self.df_between, self.df_within
            ),
            MIN_P_VALUE,
        )


def one_way_anova(df: DataFrame, group_col: str, value_col: str) -> Anova:
    """Test whether the mean of ``value_col`` differs between groups, excluding rows where either column is null."""
    sum_squares = F.when(
        F.max(value_col) > F.min(value_col), F.var_pop(value_col) * F.count("*")
    ).otherwise(0.0)
    groups = durable(
        df.dropna(subset=[group_col, value_col])
        .groupBy(F.col(group_col).alias("level"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(value_col).alias("mean"),
            sum_squares.alias("squares"),
        )
    )
    group_size, mean = F.col("rows"), F.col("mean")
    totals = groups.agg(
        F.count("*"),
        F.sum(group_size),
        F.sum(group_size * mean) / F.sum(group_size),
        F.sum("squares"),
    )
    group_count, row_count, grand_mean, ss_within = totals.first()
    (ss_between,) = groups.agg(
        F.sum(group_size * (mean - F.lit(grand_mean)) ** 2)
    ).first()
    ss_between = ss_between if group_count > 1 else 0.0
    return Anova(
        groups.drop("squares"),
        group_count,
        row_count or 0,
        ss_between,
        ss_within or 0.0,
    )


def kruskal_wallis(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run the Kruskal-Wallis test on ``value_col`` across groups, excluding rows where either column is null.

    Returns each ``level`` with its ``rows`` and ``mean_rank``, plus the test's ``df``, ``h_statistic`` and ``p_value``.
    The last two are null for a single group or constant data. Only distinct values are ranked; ties get the mean rank.
    """
    counts = durable(
        quantiles.value_counts(
            df.dropna(subset=[group_col]), [group_col], F.col(value_col)
        )
    )
    tie_count = F.col("tied")
    frequency = F.col("frequency")
    ranks = with_running_total(
        counts.groupBy("value").agg(F.sum(frequency).alias("tied")),
        [],
        ["value"],
        tie_count,
        "last",
    )
    ranked = counts.join(
        ranks.select("value", (F.col("last") - (tie_count - 1) / 2).alias("rank")),
        "value",
    )
    row_count = counts.agg(F.sum(frequency)).first()[0] or 0
    grand_mean_rank = (row_count + 1) / 2
    groups = durable(
        ranked.groupBy(F.col(group_col).alias("level")).agg(
            F.sum(frequency).alias("rows"),
            (F.sum(frequency * F.col("rank")) / F.sum(frequency)).alias("mean_rank"),
            F.sum(frequency * (F.col("rank") - grand_mean_rank) ** 2).alias("squares"),
        )
    )
    ss_between_expr = F.sum(F.col("rows") * (F.col("mean_rank") - grand_mean_rank) ** 2)
    dof, ss_between, ss_total = groups.agg(
        F.count("*") - 1, ss_between_expr, F.sum("squares")
    ).first()
    statistic = p_value = None
    if dof > 0 and ss_total:
        statistic = (row_count - 1) * ss_between / ss_total
        p_value = max(distributions.chi_squared_upper_tail(statistic, dof), MIN_P_VALUE)
    result_exprs = {
        "h_statistic": F.lit(statistic).cast("double"),
        "p_value": F.lit(p_value).cast("double"),
    }
    return groups.drop("squares").withColumns(
        {"df": F.lit(dof).cast("bigint"), **result_exprs}
    )


def tukey_matrix(anova: Anova) -> DataFrame:
    """Return the full Tukey-Kramer test matrix, with p = 1 on the diagonal. Empty if within-group variance is 0."""
    group_count = anova.group_count
    dof = max(anova.df_within, 1)

    @F.arrow_udf("double")
    def upper_tail(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distribution = None
        for statistics in batches:
            distribution = distribution or StudentisedRange(group_count, dof)
            yield pa.array(distribution.upper_tail(statistics.to_numpy()))

    pairs = matrix_cells(
        anova.groups.filter(F.lit(anova.ss_within > 0)), "level", group_count
    )
    difference = F.col("mean_b") - F.col("mean_a")
    statistic = F.abs(difference) / F.sqrt(
        anova.ss_within / dof / 2 * (1 / F.col("rows_a") + 1 / F.col("rows_b"))
    )
    results = pairs.select(
        "level_a",
        "level_b",
        difference.alias("mean_difference"),
        statistic.alias("q_statistic"),
    )
    return results.withColumn("p_adjusted", upper_tail("q_statistic"))


def proportion_test(
    df: DataFrame,
    group_col: str,
    success: Column,
    null_proportion: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each group's success rate, Clopper-Pearson confidence interval and exact binomial test.

    Rows where ``success`` is null count as failed trials.
    """

    def run_binomial_test(row: dict) -> list[tuple]:
        trials = row["trials"]
        successes = row["successes"]
        interval = distributions.clopper_pearson(successes, trials, confidence)
        p_value = max(
            distributions.binomial_two_sided(successes, trials, null_proportion),
            MIN_P_VALUE,
        )
        return [
            (row[group_col], trials, successes, successes / trials, *interval, p_value)
        ]

    counts = df.groupBy(group_col).agg(
        F.count("*").alias("trials"), F.count_if(success).alias("successes")
    )
    stats_schema = "trials bigint, successes bigint, share double, ci_low double, ci_high double, p_value double"
    return map_summaries(
        counts,
        run_binomial_test,
        f"{group_col} {dict(counts.dtypes)[group_col]}, {stats_schema}",
    )
