"""Floor size completeness, neighbourhood clustering and size imputation for one city's flats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import null_if_out_of_range
from tallymill.models.linear import (
    FactorMoments,
    LeastSquares,
    gaussian_aic,
    fit_least_squares,
    stepwise_search,
)
from tallymill.models.metrics import regression_errors
from tallymill.operators import clustering, inference
from tallymill.operators.charts import density_curves, histograms
from tallymill.operators.joins import lookup_join
from tallymill.operators.moments import drop_incomplete_rows, moments
from tallymill.plans.listing_views import (
    CITY,
    FLAT_NUMERIC_COLUMNS,
    PLAUSIBLE_SQUARE_METERS,
    select_flats,
    read_listings,
)
from tallymill.sources.files import read_csv, write_reports
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable, resolve_output_folder
from tallymill.sources.tables import LISTINGS_SCHEMA

SIZE = "square_meters"
SIZE_PREDICTORS = ["accommodates", "bathrooms", "bedrooms", "price", "guests_included"]
VARIABLES = [*FLAT_NUMERIC_COLUMNS, SIZE]
CUT_HEIGHT = 1.0
QUERY_FLATS = tuple(
    {
        "accommodates": 6,
        "bathrooms": 1,
        "bedrooms": bedrooms,
        "price": 80,
        "guests_included": 3,
    }
    for bedrooms in (3, 4)
)

_P_VALUE_DECIMALS = 4
_PERFECT_FIT_RSS = 1e-6
_RESIDUAL_TOLERANCE = 1e-6


def run_size_imputation(
    spark: SparkSession, csv_path: str, output: str, city: str = CITY
) -> DataFrame:
    """Read a city's flats from the semicolon-delimited export and impute missing floor sizes.

    Writes these reports to ``output``: ``size_shares``, ``dropped_neighbourhoods``, ``flat_clusters``,
    ``coefficients``, ``significance`` and ``holdout_error``.
    """
    columns = [
        "id",
        "city",
        "room_type",
        "neighbourhood",
        "square_feet",
        *FLAT_NUMERIC_COLUMNS,
    ]
    city_flats = durable(
        select_flats(
            read_csv(spark, csv_path, LISTINGS_SCHEMA, ";", columns, multiline=True),
            city,
        )
    )
    model = fit_size_model(city_flats)
    terms = (
        [("intercept", model.intercept), *zip(model.features, model.weights.tolist())]
        if model
        else []
    )
    write_reports(
        output,
        size_shares=compute_size_completeness(city_flats, []).drop("dropped"),
        dropped_neighbourhoods=compute_size_completeness(
            city_flats, ["neighbourhood"]
        ).filter("dropped"),
        flat_clusters=with_cluster(city_flats).select("id", "neighbourhood", "cluster"),
        coefficients=create_inline_dataframe(
            spark, terms, "term string, estimate double"
        ),
        significance=build_significance_table(spark, model),
        holdout_error=regression_errors(
            compute_holdout_residuals(city_flats, model), SIZE, "predicted", []
        ),
    )
    return impute_sizes(city_flats, model).select("id", "neighbourhood", SIZE, "source")


def compute_size_completeness(
    city_flats: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count missing, zero, usable and implausible sizes per group; ``dropped`` flags groups with no usable size."""
    total_count = F.count("*")
    non_null_count = F.count("stated_size")
    usable_count = F.count(SIZE)
    zero_count = F.count_if(F.col("stated_size") == 0)
    return city_flats.groupBy(*group_columns).agg(
        total_count.alias("flat_count"),
        (total_count - non_null_count).alias("missing_count"),
        zero_count.alias("zero_count"),
        usable_count.alias("usable_count"),
        (non_null_count - zero_count - usable_count).alias("implausible_count"),
        F.try_divide(100 * (total_count - non_null_count), total_count).alias(
            "missing_percent"
        ),
        F.try_divide(100 * zero_count, non_null_count).alias("zero_percent"),
        (usable_count == 0).alias("dropped"),
    )


def compute_neighbourhood_distances(city_flats: DataFrame) -> DataFrame:
    """Compute pairwise neighbourhood distances from Tukey's test on mean flat size.

    Two neighbourhoods are close when their rows in the adjusted p-value matrix are similar.
    """
    anova = inference.one_way_anova(city_flats, "neighbourhood", SIZE)
    matrix = inference.tukey_matrix(anova)
    return clustering.row_distances(
        matrix, "level_a", "level_b", "p_adjusted", anova.group_count, _P_VALUE_DECIMALS
    )


def cluster_neighbourhoods(
    city_flats: DataFrame, cut_height: float = CUT_HEIGHT
) -> clustering.Clustering:
    return clustering.complete_linkage(
        compute_neighbourhood_distances(city_flats), cut_height
    )


def with_cluster(city_flats: DataFrame, cut_height: float = CUT_HEIGHT) -> DataFrame:
    """Add each flat's neighbourhood ``cluster``.

    Neighbourhoods with no measured size have no cluster, so their flats are dropped.
    """
    labels = cluster_neighbourhoods(city_flats, cut_height).labels
    return lookup_join(
        city_flats, labels.withColumnRenamed("item", "neighbourhood"), "neighbourhood"
    )


def fit_size_model(city_flats: DataFrame) -> LeastSquares | None:
    """Fit a least-squares size model on complete training rows; return None if there is no unique solution."""
    train_df = drop_incomplete_rows(city_flats, VARIABLES).filter(_is_train_row())
    return fit_least_squares(
        moments(train_df, [*SIZE_PREDICTORS, SIZE]), SIZE_PREDICTORS, SIZE
    )


def build_significance_table(
    spark: SparkSession, model: LeastSquares | None
) -> DataFrame:
    """Return each term's t-test along with the model's R-squared and overall F-test.

    The result is empty if there is no model or the fit is perfect.
    """
    rows = []
    if model and model.freedom > 0 and model.rss >= _PERFECT_FIT_RSS:
        model_stats = (
            model.count,
            model.residual_deviation,
            model.r2,
            model.adjusted_r2,
            *model.f_test(),
        )
        rows = [(*term[:5], *model_stats) for term in model.coefficient_table()]
    schema = """
        term string, estimate double, std_error double, t_value double, p_value double, flat_count bigint,
        residual_std_error double, r2 double, adjusted_r2 double, f_statistic double, f_p_value double
    """
    return create_inline_dataframe(spark, rows, schema)


def fit_full_size_model(city_flats: DataFrame, factor: str) -> DataFrame:
    """Fit a Gaussian model of size on all numeric features and a categorical ``factor``.

    Returns the coefficients and fit statistics, or an empty DataFrame if the fit is perfect or not unique.
    """
    stats = FactorMoments.of(city_flats, VARIABLES, factor)
    model = fit_least_squares(stats.within, FLAT_NUMERIC_COLUMNS, SIZE)
    if model is None or model.rss < _PERFECT_FIT_RSS or not model.freedom:
        stat_fields = "std_error double, t_value double, flat_count bigint, deviance double, aic double"
        return create_inline_dataframe(
            city_flats.sparkSession, [], f"term string, estimate double, {stat_fields}"
        )
    return stats.coefficients(model).withColumns(
        {
            "t_value": F.col("estimate") / F.col("std_error"),
            "flat_count": F.lit(stats.overall.count).cast("bigint"),
            "deviance": F.lit(model.rss),
            "aic": F.lit(
                gaussian_aic(
                    stats.overall.count,
                    model.rss,
                    len(FLAT_NUMERIC_COLUMNS) + stats.level_count,
                )
            ),
        }
    )


def compute_holdout_residuals(
    city_flats: DataFrame, model: LeastSquares | None
) -> DataFrame:
    """Return the prediction and residual for each complete row in the holdout set."""
    holdout_df = drop_incomplete_rows(city_flats, VARIABLES).filter(
        ~_is_train_row() & F.lit(model is not None)
    )
    predictions = holdout_df.select(
        "id", SIZE, _prediction_or_null(model).alias("predicted")
    )
    return predictions.withColumn("residual", F.col(SIZE) - F.col("predicted"))


def impute_sizes(city_flats: DataFrame, model: LeastSquares | None) -> DataFrame:
    """Impute missing sizes with predictions in the plausible range and record each size's ``source``.

    Neighbourhoods with no measured size are dropped because the model cannot be validated there.
    """
    measured_neighbourhoods = (
        city_flats.dropna(subset=[SIZE]).select("neighbourhood").distinct()
    )
    estimate = null_if_out_of_range(
        _prediction_or_null(model), *PLAUSIBLE_SQUARE_METERS
    )
    source = (
        F.when(F.col(SIZE).isNotNull(), "measured")
        .when(estimate.isNotNull(), "predicted")
        .otherwise("missing")
    )
    eligible_flats = lookup_join(
        city_flats, measured_neighbourhoods, "neighbourhood", "semi"
    )
    return eligible_flats.withColumns(
        {"source": source, SIZE: F.coalesce(SIZE, estimate)}
    )


def area_size_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, zero and implausible sizes per neighbourhood."""
    return compute_size_completeness(read_flats(spark, tables), ["neighbourhood"])


def area_size_tukey(spark: SparkSession, tables: str) -> DataFrame:
    """Run Tukey's test on mean flat size for each pair of neighbourhoods.

    The result is empty if there are fewer than two within-group degrees of freedom.
    """
    anova = inference.one_way_anova(read_flats(spark, tables), "neighbourhood", SIZE)
    matrix = inference.tukey_matrix(anova).filter(F.lit(anova.df_within >= 2))
    return matrix.withColumnsRenamed(
        {"level_a": "neighbourhood_a", "level_b": "neighbourhood_b"}
    )


def area_size_clusters(
    spark: SparkSession,
    tables: str,
    cut_height: float = CUT_HEIGHT,
    output: str | None = None,
) -> DataFrame:
    """Cluster neighbourhoods by flat size and write the dendrogram to ``<output>/merges``."""
    city_flats = read_flats(spark, tables)
    clusters = cluster_neighbourhoods(city_flats, cut_height)
    write_reports(
        resolve_output_folder(spark, output, "clusters"), merges=clusters.merges
    )
    flat_counts = city_flats.groupBy("neighbourhood").count()
    members = durable(
        clusters.labels.toDF("neighbourhood", "cluster").join(
            flat_counts, "neighbourhood"
        )
    )
    totals = members.groupBy("cluster").agg(
        F.count("*").cast("int").alias("cluster_size"),
        F.sum("count").alias("cluster_flats"),
    )
    return members.join(totals, "cluster").select(
        "neighbourhood", "cluster", "cluster_size", "cluster_flats"
    )


def area_size_dendrogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return the neighbourhood dendrogram's merges and their heights, for choosing a cut height."""
    return cluster_neighbourhoods(read_flats(spark, tables)).merges


def area_cluster_silhouette(
    spark: SparkSession, tables: str, cut_height: float = CUT_HEIGHT
) -> DataFrame:
    """Compute the silhouette score of each neighbourhood."""
    distances = compute_neighbourhood_distances(read_flats(spark, tables))
    labels = clustering.complete_linkage(distances, cut_height).labels
    return clustering.silhouette(distances, labels).withColumnRenamed(
        "item", "neighbourhood"
    )


def size_stepwise_selection(
    spark: SparkSession, tables: str, max_steps: int = 10
) -> DataFrame:
    """Run backward elimination by AIC on the size model and return each step.

    The initial model includes all numeric features and the neighbourhood.
    """
    stats = FactorMoments.of(read_flats(spark, tables), VARIABLES, "neighbourhood")
    terms, history = ["neighbourhood", *FLAT_NUMERIC_COLUMNS], []

    def evaluate_terms(selected_terms: Sequence[str]) -> tuple[int, float]:
        return stats.fit_size(selected_terms, SIZE)

    if evaluate_terms(terms)[1] >= _PERFECT_FIT_RSS:
        history = stepwise_search(
            terms,
            stats.overall.count,
            evaluate_terms,
            allow_adding=False,
            max_steps=max_steps,
            min_gain=1e-7,
        )
    steps = [
        (index, step.term, step.parameters, step.rss, step.aic)
        for index, step in enumerate(history)
    ]
    return create_inline_dataframe(
        spark, steps, "step int, dropped string, parameters int, rss double, aic double"
    )


def size_gaussian_model(spark: SparkSession, tables: str) -> DataFrame:
    """Regress size on all numeric features and the neighbourhood; return coefficients, deviance and AIC."""
    return fit_full_size_model(read_flats(spark, tables), "neighbourhood")


def size_cluster_model(
    spark: SparkSession, tables: str, cut_height: float = CUT_HEIGHT
) -> DataFrame:
    """Fit the full size model with the neighbourhood cluster as its categorical factor.

    A lower AIC than the per-neighbourhood model indicates that the clusters are sufficient.
    """
    return fit_full_size_model(
        with_cluster(read_flats(spark, tables), cut_height), "cluster"
    )


def size_holdout_residuals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the size model's holdout residuals and write their histogram to ``<output>/residual_histogram``."""
    city_flats = read_flats(spark, tables)
    residuals = durable(
        compute_holdout_residuals(city_flats, fit_size_model(city_flats))
    )
    histogram = histograms(residuals, {"residual": (F.col("residual"), 30)})
    write_reports(
        resolve_output_folder(spark, output, "residuals"), residual_histogram=histogram
    )
    return residuals


def size_model_significance(spark: SparkSession, tables: str) -> DataFrame:
    """Return standard errors, t-values, p-values, R-squared and the F-test for the size imputation model."""
    return build_significance_table(spark, fit_size_model(read_flats(spark, tables)))


def size_residual_density(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the density of the size model's holdout residuals for a visual normality check."""
    city_flats = read_flats(spark, tables)
    residuals = durable(
        compute_holdout_residuals(city_flats, fit_size_model(city_flats)).withColumn(
            "curve", F.lit(0)
        )
    )
    count, residual_range = residuals.agg(
        F.count("*"), F.zeroifnull(F.max("residual") - F.min("residual"))
    ).first()
    curve = density_curves(
        residuals.filter(F.lit(residual_range > _RESIDUAL_TOLERANCE)),
        "curve",
        "residual",
        margin=3,
    )
    return curve.select(
        "point",
        "residual",
        "density",
        "bandwidth",
        F.lit(count).cast("bigint").alias("flat_count"),
    )


def size_what_if_scoring(
    spark: SparkSession,
    tables: str,
    described: Sequence[Mapping[str, float]] = QUERY_FLATS,
) -> DataFrame:
    """Return the predicted size of each query flat in ``described`` and its difference from the first prediction."""
    model = fit_size_model(read_flats(spark, tables))
    feature_rows = (
        [[float(flat[name]) for name in SIZE_PREDICTORS] for flat in described]
        if model
        else []
    )
    query_df = create_inline_dataframe(
        spark, feature_rows, ", ".join(f"{name} double" for name in SIZE_PREDICTORS)
    )
    predictions = query_df.select(
        F.col("bedrooms").cast("int"),
        _prediction_or_null(model).alias("predicted_square_meters"),
    )
    baseline_size = predictions.first().predicted_square_meters if feature_rows else 0.0
    return predictions.withColumn(
        "difference", F.col("predicted_square_meters") - baseline_size
    )


def read_flats(spark: SparkSession, tables: str) -> DataFrame:
    return select_flats(read_listings(spark, tables))


def _is_train_row() -> Column:
    """Return the predicate for the 70% training split: ids ending in 0 to 6."""
    return F.abs(F.col("id") % 10) < 7


def _prediction_or_null(model: LeastSquares | None) -> Column:
    return model.prediction() if model else F.lit(None).cast("double")
