"""Aggregations for histograms, box plots and density curves. Rendering is left to downstream tools."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import grid_value
from tallymill.operators import quantiles
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

# Values are grouped into bins of 1/256 bandwidth, which changes no kernel value by more than 0.3%.
_BINS_PER_BANDWIDTH = 256
# Beyond this many bandwidths a normal density underflows to zero in double precision.
_KERNEL_RADIUS = 39


def histograms(df: DataFrame, series: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """Compute equal-width histograms for all ``name: (value, bins)`` series in two scans, including empty bins.

    A series with fewer than two distinct values produces no rows.
    """
    ranges = df.agg(
        *[
            F.struct(F.min(value), F.max(value), F.count(value))
            for value, _ in series.values()
        ]
    ).first()
    edges, bin_exprs = [], []
    for (name, (value, bins)), (low, high, count) in zip(series.items(), ranges):
        if low == high:
            continue
        width = (high - low) / bins
        bounds = [low + index * width for index in range(bins)] + [high]
        edges += [
            (name, index, bounds[index], bounds[index + 1], count * width)
            for index in range(bins)
        ]
        bin_index = F.least(
            F.floor(bins * (value.cast("double") - low) / (high - low)), F.lit(bins - 1)
        )
        bin_exprs.append(F.when(value.isNotNull(), F.struct(F.lit(name), bin_index)))

    schema = "series string, bin int, lower_edge double, upper_edge double, area double"
    binned = df.select(
        F.inline(F.array(*bin_exprs).cast("array<struct<series:string,bin:int>>"))
    )
    all_bins = create_inline_dataframe(df.sparkSession, edges, schema).join(
        binned.groupBy("series", "bin").count(), ["series", "bin"], "left"
    )
    frequency = F.zeroifnull("count")
    return all_bins.withColumns(
        {"frequency": frequency, "density": frequency / F.col("area")}
    ).drop("area", "count")


def group_histograms(
    df: DataFrame, by: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Compute an equal-width histogram over each group's range of ``value``, including empty bins.

    ``share`` is the fraction of the group's rows in each bin. A group with a null key or with fewer than two distinct
    values produces no rows.
    """
    counts = durable(
        quantiles.value_counts(df.dropna(subset=list(by)), by, F.col(value))
    )
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    aggregates = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("frequency").alias("rows"),
    )
    ranges = Lookup.of(counts.groupBy(*by).agg(*aggregates).filter(high > low))
    bin_expr = F.least(
        F.floor(bins * (F.col("value") - low) / (high - low)), F.lit(bins - 1)
    ).cast("int")
    binned = lookup_join(counts, ranges, by).select(
        *ranges.rows.columns, bin_expr.alias("bin"), "frequency"
    )
    zeros = ranges.rows.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), F.lit(0)
    )
    all_bins = (
        binned.union(zeros)
        .groupBy(*ranges.rows.columns, "bin")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return all_bins.select(
        *by,
        "bin",
        (low + bin_index * (high - low) / bins).alias("lower_edge"),
        F.when(bin_index == bins - 1, high)
        .otherwise(low + (bin_index + 1) * (high - low) / bins)
        .alias("upper_edge"),
        "frequency",
        (F.col("frequency") / F.col("rows")).alias("share"),
    )


def box_summary(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute quartiles, whiskers and the list of distinct ``outliers`` of ``value`` per group, skipping null keys.

    The list suits low-cardinality values, such as integer prices. ``box_outliers`` has no such limit.
    """
    counts = quantiles.value_counts(df.dropna(subset=list(by)), by, F.col(value))
    outliers = F.sort_array(
        F.collect_list(F.when(~_inside_fences(), F.col("value")))
    ).alias("outliers")
    return _compute_box_stats(counts, by, outliers)


def box_outliers(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's box plot statistics with one row per distinct ``outlier`` and its ``outlier_frequency``.

    A group without outliers gets a single row in which both columns are null.
    """
    counts = durable(
        quantiles.value_counts(df.dropna(subset=list(by)), by, F.col(value))
    )
    box_stats = Lookup.of(_compute_box_stats(counts, by))
    outliers = lookup_join(counts, box_stats, by).filter(~_inside_fences())
    rows = box_stats.rows.filter("outlier_count = 0").unionByName(
        outliers, allowMissingColumns=True
    )
    return rows.withColumnsRenamed(
        {"value": "outlier", "frequency": "outlier_frequency"}
    )


def density_curves(
    df: DataFrame, group: str, value: str, points: int = 512, margin: float = 0
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``value`` for each non-constant group, using Silverman's bandwidth.

    All groups share one grid, which extends ``margin`` bandwidths beyond the extremes. Kernels are summed over binned
    values, so the cost of evaluating the grid does not grow with the number of rows.
    """
    counts = durable(
        quantiles.value_counts(df.dropna(subset=[group]), [group], F.col(value))
    )
    summary = quantiles.summarise_counts(counts, [group])
    scale = F.least("stddev", F.nullif((F.col("q3") - F.col("q1")) / 1.34, F.lit(0.0)))
    non_constant = summary.filter(F.col("maximum") > F.col("minimum"))
    group_stats = Lookup.of(
        non_constant.withColumn("bandwidth", 0.9 * scale * F.col("value_count") ** -0.2)
    )
    padding = margin * F.col("bandwidth")
    low, high = group_stats.rows.agg(
        F.min(F.col("minimum") - padding), F.max(F.col("maximum") + padding)
    ).first()
    low, high = (0.0, 1.0) if low is None else (low, high)

    bandwidth = F.col("bandwidth")
    centre = F.col("centre")
    binned = (
        lookup_join(counts, group_stats, group)
        .groupBy(
            group, "bandwidth", F.rint(F.col("value") / bandwidth * _BINS_PER_BANDWIDTH)
        )
        .agg(
            (F.sum(F.col("value") * F.col("frequency")) / F.sum("frequency")).alias(
                "centre"
            ),
            F.sum(F.col("frequency") / F.col("value_count")).alias("share"),
        )
    )

    def to_index(x: Column) -> Column:
        return F.least(F.greatest((x - low) / (high - low), F.lit(0.0)), F.lit(1.0)) * (
            points - 1
        )

    radius = _KERNEL_RADIUS * bandwidth
    support = F.sequence(
        F.floor(to_index(centre - radius)), F.ceil(to_index(centre + radius))
    ).cast("array<int>")
    grid_x = grid_value(F.col("point"), low, high, points)
    z_score = (grid_x - centre) / bandwidth
    kernels = binned.withColumn("point", F.explode(support)).select(
        group,
        "bandwidth",
        "point",
        (F.col("share") * F.exp(-0.5 * z_score * z_score)).alias("height"),
    )
    grid_points = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    baseline = group_stats.rows.select(
        group, "bandwidth", grid_points, F.lit(0.0).alias("height")
    )
    density = F.sum("height") / (bandwidth * math.sqrt(2 * math.pi))
    curves = (
        kernels.unionByName(baseline)
        .groupBy(group, "point", "bandwidth")
        .agg(density.alias("density"))
    )
    return curves.select(group, "point", grid_x.alias(value), "bandwidth", "density")


def _compute_box_stats(
    counts: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    summary = quantiles.group_with_summary(counts, by).agg(
        F.min(F.when(_inside_fences(), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(_inside_fences(), F.col("value"))).alias("upper_whisker"),
        quantiles.count_rows_where(~_inside_fences()).alias("outlier_count"),
        *extra_aggregates,
    )
    box_cols = ("lower_whisker", "q1", "median", "q3", "upper_whisker")
    return summary.select(
        *by,
        "value_count",
        *box_cols,
        *summary.columns[summary.columns.index("outlier_count") :],
    )


def _inside_fences() -> Column:
    return F.col("value").between(*quantiles.iqr_fences())
