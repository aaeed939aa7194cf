"""Complete-linkage clustering and silhouette scores for the rows of a group-by-group matrix."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import squared_distance
from tallymill.operators.columns import union_by_name
from tallymill.operators.tiles import matrix_cells
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

MAX_LOCAL_CLUSTERS = 500
_MERGES_SCHEMA = "cluster string, absorbed string, height double"


@dataclass(frozen=True)
class Clustering:
    """Clustering result. ``labels`` maps each ``item`` to its ``cluster`` at the cut height. ``merges`` is the full
    dendrogram: ``absorbed`` merges into ``cluster`` at ``height``. Clusters take the smallest name of their members.
    """

    labels: DataFrame
    merges: DataFrame


def row_distances(
    matrix: DataFrame,
    row_key: str,
    col_key: str,
    value_col: str,
    size: int,
    decimals: int,
) -> DataFrame:
    """Return Euclidean distances between the rows of a long-format square matrix as ``(item_a, item_b, distance)``.

    Values are rounded to ``decimals`` places and scaled to integers, so floating-point error cannot break ties.
    """
    scale = 10.0**decimals
    entries = F.sort_array(
        F.collect_list(
            F.struct(col_key, F.rint(F.col(value_col) * scale).alias("whole"))
        )
    )
    vectors = durable(
        matrix.groupBy(F.col(row_key).alias("item")).agg(
            entries["whole"].alias("vector")
        )
    )
    distance = F.sqrt(squared_distance(F.col("vector_a"), F.col("vector_b"))) / scale
    return durable(
        matrix_cells(vectors, "item", size).select(
            "item_a", "item_b", distance.alias("distance")
        )
    )


def complete_linkage(
    distances: DataFrame,
    cut_height: float,
    max_local_clusters: int = MAX_LOCAL_CLUSTERS,
) -> Clustering:
    """Cluster named items from their full distance matrix, breaking ties by each pair's sorted names.

    Complete linkage is reducible (Murtagh, 1983), so all mutual nearest neighbours can merge in one iteration. Spark
    iterates until at most ``max_local_clusters`` remain, and the remaining merges run on the driver.
    """
    a, b = F.col("item_a"), F.col("item_b")
    labels = distances.filter(a == b).select(a.alias("item"), a.alias("cluster"))
    edges = distances.filter(a != b)
    cluster_count = labels.count()
    merges = []
    while cluster_count > max(max_local_clusters, 1):
        nearest = (
            edges.groupBy(a)
            .agg(F.min(F.struct("distance", b)).alias("edge"))
            .select(a, "edge.*")
        )
        candidates = nearest.groupBy(
            F.least(a, b).alias("cluster"), F.greatest(a, b).alias("absorbed")
        )
        candidates = candidates.agg(
            F.max("distance").alias("height"), F.count("*").alias("votes")
        )
        mutual_pairs = durable(candidates.filter("votes = 2").drop("votes"))
        relabelled = _relabel_merged_clusters(
            _relabel_merged_clusters(edges, "item_a", mutual_pairs),
            "item_b",
            mutual_pairs,
        )
        edges = durable(
            relabelled.filter(a != b)
            .groupBy(a, b)
            .agg(F.max("distance").alias("distance"))
        )
        labels = durable(
            _relabel_merged_clusters(
                labels, "cluster", mutual_pairs.filter(F.col("height") <= cut_height)
            )
        )
        merges.append(mutual_pairs)
        cluster_count -= mutual_pairs.count()

    spark = distances.sparkSession
    local_merges = _merge_in_memory(edges.filter(a < b).collect())
    roots: dict[str, str] = {}
    for cluster, absorbed, height in reversed(local_merges):
        if height <= cut_height:
            roots[absorbed] = roots.get(cluster, cluster)
    labels = _relabel_merged_clusters(
        labels,
        "cluster",
        create_inline_dataframe(
            spark, roots.items(), "absorbed string, cluster string"
        ),
    )
    merges.append(create_inline_dataframe(spark, local_merges, _MERGES_SCHEMA))
    return Clustering(labels.select("item", "cluster"), union_by_name(merges))


def _relabel_merged_clusters(
    df: DataFrame, column: str, merges: DataFrame
) -> DataFrame:
    """Replace each absorbed cluster in ``column`` with the cluster it merged into."""
    mapping = merges.select(
        F.col("absorbed").alias(column), F.col("cluster").alias("_into")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_into", column))
        .drop("_into")
    )


def _merge_in_memory(edges: list) -> list[tuple[str, str, float]]:
    names = sorted({name for edge in edges for name in (edge.item_a, edge.item_b)})
    indices = {name: index for index, name in enumerate(names)}
    matrix = np.full((len(names), len(names)), np.inf)
    for edge in edges:
        matrix[indices[edge.item_a], indices[edge.item_b]] = matrix[
            indices[edge.item_b], indices[edge.item_a]
        ] = edge.distance
    merges = []
    for _ in names[1:]:
        target, source = divmod(int(matrix.argmin()), len(names))
        merges.append((names[target], names[source], float(matrix[target, source])))
        matrix[target] = matrix[:, target] = np.maximum(matrix[target], matrix[source])
        matrix[source] = matrix[:, source] = np.inf
    return merges


def silhouette(distances: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each item's mean intra-cluster distance, mean nearest-cluster distance and silhouette score.

    Items in singleton clusters score 0. If there is only one cluster, ``outer_distance`` and the score are null.
    """
    labelled = distances.join(labels.toDF("item_b", "other"), "item_b").join(
        labels.toDF("item_a", "cluster"), "item_a"
    )
    mean_distance = F.avg(F.when(F.col("item_a") != F.col("item_b"), F.col("distance")))
    means = labelled.groupBy(F.col("item_a").alias("item"), "cluster", "other").agg(
        mean_distance.alias("mean")
    )
    same_cluster = F.col("cluster") == F.col("other")
    items = means.groupBy("item", "cluster").agg(
        F.max(F.when(same_cluster, F.col("mean"))).alias("inner"),
        F.min(F.when(~same_cluster, F.col("mean"))).alias("outer_distance"),
    )
    intra = F.col("inner")
    inter = F.col("outer_distance")
    score = F.when(
        inter.isNotNull(),
        F.coalesce(F.try_divide(inter - intra, F.greatest(intra, inter)), F.lit(0.0)),
    )
    return items.select(
        "item",
        "cluster",
        F.zeroifnull(intra).alias("inner_distance"),
        inter,
        score.alias("silhouette"),
    )
