"""Ranking, running totals and top-k selection that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources.scratch import durable

Order = Sequence[Column | str]

_SMALL_LIMIT = 100
_PRESELECTION_BUCKETS = 256


def top_rows(
    df: DataFrame, order_by: Order, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle. With a large limit and many tasks, that still leaves many
    rows per group, so large limits are first applied within buckets in parallel.
    """

    def select_top_rows(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col(rank) <= limit)

    if limit > _SMALL_LIMIT:
        bucketed_df = df.withColumn(
            "_lane", F.spark_partition_id() % _PRESELECTION_BUCKETS
        )
        df = select_top_rows(bucketed_df, [*group_cols, "_lane"]).drop("_lane", rank)
    return select_top_rows(df, group_cols)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
    **group_sums: Column
) -> DataFrame:
    """Add the inclusive running total of ``weight`` per group as ``output_col``, plus totals for any ``group_sums``.

    ``order_by`` must be unique within a group. Rows are range-partitioned so a large group spans many tasks; each
    partition is summed independently and offset by the totals of the preceding ones. The partitioned data is
    checkpointed because range boundaries are sampled and must not change between the two reads.
    """
    partition_keys = {
        "_group": F.struct(*group_cols) if group_cols else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    partitioned_df = durable(
        df.repartitionByRange(*group_cols, *order_by).withColumns(partition_keys)
    )
    local_window = Window.partitionBy(*partition_keys)
    local_cumsum = F.sum(weight).over(
        local_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution coalesced the data into one partition, so no offsets or shuffle are needed.
        sums = {
            name: F.sum(value).over(local_window) for name, value in group_sums.items()
        }
        return (
            partitioned_df.coalesce(1)
            .withColumns({**sums, output_col: local_cumsum})
            .drop(*partition_keys)
        )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned_df.groupBy(*partition_keys).agg(
        F.zeroifnull(F.sum(F.sum(weight)).over(preceding_window)).alias("_offset"),
        *[
            F.sum(F.sum(value)).over(group_window).alias(name)
            for name, value in group_sums.items()
        ],
    )
    return (
        partitioned_df.join(offsets, list(partition_keys))
        .withColumn(output_col, F.col("_offset") + local_cumsum)
        .drop(*partition_keys, "_offset")
    )


def with_rank(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_total(df, group_cols, order_by, F.lit(1), rank)
