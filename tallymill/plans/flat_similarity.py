"""Principal component analysis (PCA) of flat features and similar-flat recommendations."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.decomposition import PrincipalComponents
from tallymill.operators.joins import lookup_join
from tallymill.operators.moments import drop_incomplete_rows
from tallymill.operators.neighbours import nearest_neighbours
from tallymill.operators.ordering import top_rows, with_rank
from tallymill.plans.flat_sizes import (
    SIZE,
    VARIABLES,
    cluster_neighbourhoods,
    impute_sizes,
    fit_size_model,
    read_flats,
)
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

QUERY_FLAT = {
    "accommodates": 6,
    "bathrooms": 1,
    "bedrooms": 3,
    "beds": 3,
    "price": 80,
    "guests_included": 3,
    "extra_people": 10,
    "review_scores_rating": 95,
    "latitude": 40.4165,
    "longitude": -3.707456,
    "square_meters": 90,
}
# Searching within this fraction of each flat's distance bound gives over 95% recall.
DISTANCE_THRESHOLD = 0.4
_TOLERANCE = 1e-9


def similar_flats_job(
    spark: SparkSession,
    tables: str,
    described: Mapping[str, float] = QUERY_FLAT,
    neighbours: int = 5,
) -> DataFrame:
    """Impute missing sizes and return the flats nearest to the query flat ``described`` in PCA space."""
    missing_features = sorted(set(VARIABLES) - set(described))
    if missing_features:
        raise ValueError(f"the described flat lacks: {', '.join(missing_features)}")
    candidates = _get_imputed_flats(read_flats(spark, tables))
    pca = PrincipalComponents.fit(candidates, VARIABLES)
    distances = candidates.filter(F.lit(pca.count >= 2)).select(
        "id", "neighbourhood", SIZE, pca.distance_to(described).alias("distance")
    )
    return top_rows(distances, ["distance", "id"], neighbours).select(
        "rank", *distances.columns
    )


def flat_principal_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loadings and explained variance of a PCA fitted on flats with complete features."""
    _, pca = _read_flats_and_fit_pca(spark, tables)
    variance_ratios = pca.variances / pca.variances.sum()
    summaries = zip(
        pca.loadings, pca.variances, variance_ratios, np.cumsum(variance_ratios)
    )
    rows = [
        (component, variable, loading, *variance_stats)
        for component, (loadings, *variance_stats) in enumerate(summaries, 1)
        for variable, loading in zip(pca.columns, loadings)
    ]
    variance_fields = "variance double, variance_share double, cumulative_share double"
    return create_inline_dataframe(
        spark,
        rows,
        f"component int, variable string, loading double, {variance_fields}",
    )


def flat_component_scores(
    spark: SparkSession, tables: str, count: int = 6
) -> DataFrame:
    """Project each flat with complete features onto the first ``count`` principal components."""
    complete_flats, pca = _read_flats_and_fit_pca(spark, tables)
    return complete_flats.select(
        "id", *[pca.score(index).alias(f"pc{index + 1}") for index in range(count)]
    )


def flat_component_cluster_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Report which principal component best separates the neighbourhood clusters.

    Neighbourhood and cluster are ordinal-encoded in sort order and added to the features. For each component,
    report the absolute loading of the encoded cluster and the ratio of between-cluster to total variance.
    """
    city_flats = read_flats(spark, tables)
    ordinal_columns = ["neighbourhood_place", "cluster_place"]
    labels = cluster_neighbourhoods(city_flats).labels.toDF("neighbourhood", "cluster")
    clusters = with_rank(
        labels.select("cluster").distinct(), ["cluster"], rank="cluster_place"
    )
    encoded_labels = with_rank(
        labels, ["neighbourhood"], rank="neighbourhood_place"
    ).join(clusters, "cluster")
    flats = lookup_join(_get_imputed_flats(city_flats), encoded_labels, "neighbourhood")
    pca = PrincipalComponents.fit(flats, [*VARIABLES, *ordinal_columns])

    rows = []
    if "cluster_place" in pca.columns:
        variances = pca.variances[pca.variances > _TOLERANCE]
        means = [F.avg(pca.score(i)) for i in range(len(variances))]
        by_cluster = flats.groupBy("cluster_place").agg(
            F.count("*").alias("rows"), F.array(*means).alias("means")
        )
        ss_between = by_cluster.agg(
            *[F.sum(F.col("rows") * F.col("means")[i] ** 2) for i in range(len(means))]
        ).first()
        between_ratios = np.array(ss_between) / (variances * (pca.count - 1))
        loadings = np.abs(
            pca.loadings[: len(variances), pca.columns.index("cluster_place")]
        )
        metrics = (
            variances,
            loadings,
            between_ratios,
            _argmax_mask(loadings),
            _argmax_mask(between_ratios),
        )
        rows = [
            (component, *row)
            for component, row in enumerate(
                zip(*(values.tolist() for values in metrics)), 1
            )
        ]
    stat_fields = "variance double, cluster_loading double, between_share double"
    return create_inline_dataframe(
        spark,
        rows,
        f"component int, {stat_fields}, top_loading boolean, top_share boolean",
    )


def flat_neighbours_approximate(
    spark: SparkSession,
    tables: str,
    neighbours: int = 5,
    reach: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Find the approximate nearest neighbours of each flat with complete features, excluding the flat itself.

    A ``reach`` of 1 gives exact results; lower values trade recall for speed.
    """
    complete_flats, pca = _read_flats_and_fit_pca(spark, tables)
    points = complete_flats.select(
        "id", F.array(*pca.standardised() or [F.lit(0.0)]).alias("vector")
    )
    return nearest_neighbours(points, neighbours, reach)


def _get_imputed_flats(city_flats: DataFrame) -> DataFrame:
    """Impute missing sizes and drop flats that still have missing features."""
    imputed_flats = impute_sizes(city_flats, fit_size_model(city_flats)).select(
        "id", "neighbourhood", *VARIABLES
    )
    return drop_incomplete_rows(durable(imputed_flats), VARIABLES)


def _argmax_mask(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values)) == np.argmax(values >= values.max() - _TOLERANCE)


def _read_flats_and_fit_pca(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, PrincipalComponents]:
    complete_flats = durable(
        drop_incomplete_rows(read_flats(spark, tables), VARIABLES).select(
            "id", *VARIABLES
        )
    )
    return complete_flats, PrincipalComponents.fit(complete_flats, VARIABLES)
