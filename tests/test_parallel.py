import operator
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.operators.parallel import reduce_partitions, ensure_parallelism
from tallymill.sources.scratch import durable, new_scratch_path, get_scratch_root


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_tree_reduce_merges_each_partition_once_in_order(spark, fan_in):
    df = spark.range(0, 40, 1, 13).filter("id NOT BETWEEN 10 AND 19")
    merged = reduce_partitions(
        df,
        lambda batches: (batch[0].to_pylist() for batch in batches),
        operator.add,
        fan_in,
    )
    assert merged == [*range(10), *range(20, 40)]


def test_reduce_partitions_returns_none_for_empty_input(spark):
    assert (
        reduce_partitions(
            spark.range(0), lambda batches: map(len, batches), operator.add
        )
        is None
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, 1, parallelism + 1)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        ensure_parallelism(spark.range(0, 1000, 1, 1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = durable(spark.range(5))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )
    assert new_scratch_path(spark, "job").startswith(
        checkpoint_dir
    ) and new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
