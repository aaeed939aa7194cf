"""Parallelism utilities: repartitioning, concurrent Spark actions and tree reduction of partition summaries."""

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallymill.sources.inline import build_arrow_batch, ddl_to_arrow_schema

Item = TypeVar("Item")
Result = TypeVar("Result")

MERGE_FAN_IN = 64
_SUMMARIES_SCHEMA = "part bigint, summary binary"


def ensure_parallelism(
    df: DataFrame, key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan by its unique ``key`` unless it already has more partitions than cores.

    Use before expensive per-row work, since compressed exports and single row groups are not splittable. Large tables
    have enough partitions and are not shuffled. For a stream, pass the table it replays as ``stored`` to supply the
    partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        (df if stored is None else stored).select(key).rdd.getNumPartitions()
    )
    return df if num_partitions > num_cores else df.repartition(num_cores, key)


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the configured shuffle partition count, used to stop AQE from coalescing compute-heavy stages by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply compute-heavy ``work`` to each group. The caller must bound the group size."""
    # toDF assigns new attribute IDs. With shared lineage, Spark would otherwise prune the right side's columns as unused.
    grouped = [
        df.toDF(*df.columns)
        .repartition(shuffle_partition_count(df), *keys)
        .groupBy(*keys)
        for df in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(work, schema)


def cogroup_shards(
    left: DataFrame,
    right: DataFrame,
    num_shards: int,
    work: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``work(shard, left_table, right_table)`` in a separate task for each ``shard`` in ``range(num_shards)``.

    The caller must bound the shard size. The output can be any size, because ``work`` yields it in batches.
    """
    side_names = "left", "right"

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_pairs = [
            [
                pa.RecordBatch.from_struct_array(batch[name].drop_null())
                for name in side_names
            ]
            for batch in batches
        ]
        if batch_pairs:
            yield from work(
                TaskContext.get().partitionId(),
                *map(pa.Table.from_batches, zip(*batch_pairs)),
            )

    left, right = (
        df.select(
            F.col("shard").cast("int"), F.struct(*df.drop("shard").columns).alias(name)
        )
        for df, name in zip((left, right), side_names)
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .mapInArrow(process_shard, schema)
    )


def run_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, in the caller's job group."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_summaries(
    df: DataFrame, expand: Callable[[dict], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Flat-map each row of per-group statistics to result rows on the executors."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_arrow_batch(
                (result for row in batch.to_pylist() for result in expand(row)),
                arrow_schema,
            )

    return df.mapInArrow(expand_batches, schema)


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterable[Result]],
    merge: Callable[[Result, Result], Result],
    fan_in: int = MERGE_FAN_IN,
) -> Result | None:
    """Tree-reduce the fixed-size summaries that ``summarise`` yields per partition. Return None if there are none.

    Summaries are plain tuples, dicts and arrays. They are merged in partition order through a tree of shuffles, so
    no process receives more than ``fan_in`` of them and the result does not depend on task timing. Pass a scan or a
    checkpoint: getting the partition count of any other plan runs its shuffles an extra time.
    """

    def serialise_summary(partition_id: int, summary: Result) -> pa.Table:
        return pa.table({"part": [partition_id], "summary": [pickle.dumps(summary)]})

    def merge_rows(rows: Iterable) -> Result:
        sorted_rows = sorted(rows, key=lambda row: row["part"])
        return functools.reduce(
            merge, (pickle.loads(row["summary"]) for row in sorted_rows)
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = iter(summarise(batches))
        first = next(partials, None)
        if first is not None:
            yield from serialise_summary(
                TaskContext.get().partitionId(),
                functools.reduce(merge, partials, first),
            ).to_batches()

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        return serialise_summary(
            siblings["parent"][0].as_py(), merge_rows(siblings.to_pylist())
        )

    summaries_df = df.mapInArrow(summarise_partition, _SUMMARIES_SCHEMA)
    num_summaries = df.rdd.getNumPartitions()
    while num_summaries > fan_in:
        by_parent = summaries_df.withColumn(
            "parent", F.expr(f"part DIV {fan_in}")
        ).groupBy("parent")
        summaries_df = by_parent.applyInArrow(merge_siblings, _SUMMARIES_SCHEMA)
        num_summaries = -(-num_summaries // fan_in)
    rows = summaries_df.collect()
    return merge_rows(rows) if rows else None
