"""Connected components by hooking and pointer jumping, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.staging import Stage
from tallymill.sources.scratch import durable


def connected_components(edges: DataFrame, stage: Stage = durable) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has two columns of node ids. Edges are directed from the larger node to the smaller. In each iteration a
    node keeps only its smallest parent and attaches its other parents to that one (hooking), then every pointer
    advances to its parent's smallest parent (pointer jumping). Per-node minima use partial aggregation and both sides
    of each join are materialized, so Spark can split the skewed partitions of high-degree nodes.
    """
    node_cols = edges.columns
    pointers = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    pointers = stage(pointers.filter("node != root").distinct())
    while True:
        min_parents = stage(pointers.groupBy("node").agg(F.min("root").alias("lowest")))
        needs_hook = F.col("root") != F.col("lowest")
        hooked = pointers.join(min_parents, "node").select(
            F.when(needs_hook, F.col("root")).otherwise(F.col("node")).alias("node"),
            "lowest",
            needs_hook.alias("moved"),
        )
        jumped = hooked.join(min_parents.toDF("lowest", "beyond"), "lowest", "left")
        changed = F.bool_or(F.col("moved") | F.col("beyond").isNotNull()).alias("moved")
        pointers = stage(
            jumped.groupBy("node", F.coalesce("beyond", "lowest").alias("root")).agg(
                changed
            )
        )
        if not pointers.agg(F.bool_or("moved")).first()[0]:
            return pointers.drop("moved")
