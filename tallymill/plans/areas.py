"""Statistics for entire-home listings by area: rankings, hypothesis tests, correlations and price regressions."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import square_meters
from tallymill.models.linear import fit_size, fit_least_squares, stepwise_search
from tallymill.operators import charts, inference
from tallymill.operators.columns import rename_by_position
from tallymill.operators.correlation import group_correlations
from tallymill.operators.moments import (
    Moments,
    drop_incomplete_rows,
    group_moments,
    summary_from_row,
)
from tallymill.operators.ordering import with_rank
from tallymill.operators.parallel import map_summaries
from tallymill.plans.listing_views import (
    ENTIRE_HOME,
    select_homes,
    is_city_postcode,
    read_listings,
    repair_postcode,
)
from tallymill.sources.files import read_csv
from tallymill.sources.inline import create_inline_dataframe

EXTRACT_SCHEMA = """
    zipcode string, neighbourhood_cleansed string, property_type string, room_type string, accommodates int,
    bathrooms double, bedrooms double, beds double, bed_type string, amenities string, square_feet double,
    price double, review_scores_rating double
"""
EXTRACT_COLUMN_NAMES = """
    postcode area property_type room_type guests bathrooms bedrooms beds bed_type amenities square_feet price rating
""".split()

SHORTLIST_LENGTH = 5
SHORTLIST_MIN_HOMES = 100

PRICE_PREDICTORS = ["accommodates", "bathrooms", "bedrooms", "square_meters"]
PRICE_MODELS = {
    "full": PRICE_PREDICTORS,
    "size": ["square_meters"],
    "rooms": ["bedrooms"],
}
_VARIABLES = [*PRICE_PREDICTORS, "price"]


def read_extract(
    spark: SparkSession, path: str, column_names: Sequence[str] = EXTRACT_COLUMN_NAMES
) -> DataFrame:
    """Read the CSV extract, rename its columns, repair postcodes and add sizes in square meters."""
    extract_df = rename_by_position(
        read_csv(spark, path, EXTRACT_SCHEMA, multiline=True, keep_empty_text=True),
        column_names,
    )
    return extract_df.withColumns(
        {
            "postcode": repair_postcode(F.col("postcode")),
            "square_meters": square_meters(F.col("square_feet")),
        }
    )


def run_area_statistics(spark: SparkSession, extract_path: str) -> DataFrame:
    """Rank the areas in an extract by the count and mean price of their entire-home listings."""
    listings_df = read_extract(spark, extract_path).dropna(subset=["postcode", "area"])
    return rank_areas(listings_df.filter(F.col("room_type") == ENTIRE_HOME))


def rank_areas(homes_df: DataFrame) -> DataFrame:
    """Return each area's statistics with its home count, mean price and shortlist ranks.

    The shortlist holds the most expensive areas with more than ``SHORTLIST_MIN_HOMES`` homes.
    """
    stats_df = _compute_area_stats(homes_df)
    scores = {
        "count_rank": F.col("home_count"),
        "price_rank": F.col("mean_price"),
        "shortlist_rank": _shortlist_price(),
    }
    scores_df = stats_df.withColumns(scores).unpivot(
        stats_df.columns, list(scores), "ranking", "score"
    )
    ranked_df = with_rank(
        scores_df.dropna(subset=["score"]), [F.desc("score"), "area"], ["ranking"]
    )
    ranked_df = ranked_df.filter(
        (F.col("ranking") != "shortlist_rank") | (F.col("rank") <= SHORTLIST_LENGTH)
    )
    rank_cols = [
        F.max(F.when(F.col("ranking") == name, F.col("rank"))).cast("int").alias(name)
        for name in scores
    ]
    return ranked_df.groupBy(*stats_df.columns).agg(*rank_cols)


def room_type_price_anova(
    spark: SparkSession, tables: str, price_below: float = 100.0
) -> DataFrame:
    """Compute the mean price per room type and a one-way ANOVA for listings under ``price_below``."""
    anova = inference.one_way_anova(
        _read_listings_below_price(spark, tables, price_below), "room_type", "price"
    )
    fields_by_type = {
        "bigint": ("df_between", "df_within"),
        "double": ("ss_between", "ss_within", "f_statistic", "p_value"),
    }
    anova_cols = {
        name: F.lit(getattr(anova, name)).cast(sql_type)
        for sql_type, names in fields_by_type.items()
        for name in names
    }
    return anova.groups.toDF("room_type", "listing_count", "mean_price").withColumns(
        anova_cols
    )


def room_type_price_rank_test(
    spark: SparkSession, tables: str, price_below: float = 100.0
) -> DataFrame:
    """Run a Kruskal-Wallis test of price by room type, which does not assume normally distributed prices."""
    result_df = inference.kruskal_wallis(
        _read_listings_below_price(spark, tables, price_below), "room_type", "price"
    )
    return result_df.withColumnsRenamed({"level": "room_type", "rows": "listing_count"})


def priciest_areas_size_anova(spark: SparkSession, tables: str) -> DataFrame:
    """Shortlist the most expensive areas and run a one-way ANOVA on their floor sizes."""
    homes_df = _read_homes(spark, tables)
    eligible_df = _compute_area_stats(homes_df).filter(_shortlist_price().isNotNull())
    shortlist = (
        eligible_df.orderBy(F.desc("mean_price"), "area")
        .select("area")
        .take(SHORTLIST_LENGTH)
    )
    areas = [row.area for row in shortlist]
    anova = inference.one_way_anova(
        homes_df.filter(F.col("area").isin(areas)), "area", "square_meters"
    )
    schema = "areas array<string>, size_count bigint, group_count int, f_statistic double, p_value double"
    return create_inline_dataframe(
        spark,
        [(areas, anova.row_count, anova.group_count, anova.f_statistic, anova.p_value)],
        schema,
    )


def three_bedroom_share_test(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the proportion of three-bedroom homes per area, with an exact confidence interval and test."""
    return inference.proportion_test(
        _read_homes(spark, tables), "area", F.col("bedrooms") == 3
    )


def area_density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a smooth density curve of home prices for each area."""
    return charts.density_curves(_read_homes(spark, tables), "area", "price")


def area_size_density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a smooth density curve of advertised floor sizes for each area."""
    return charts.density_curves(_read_homes(spark, tables), "area", "square_meters")


def area_size_bedroom_histograms(
    spark: SparkSession, tables: str, bins: int = 30
) -> DataFrame:
    """Compute floor size and bedroom histograms per area, to spot implausible values that could distort correlations."""
    complete_df = drop_incomplete_rows(_read_homes(spark, tables), PRICE_PREDICTORS)
    # Bin sizes in the original square feet so that conversion rounding cannot move a value across a bin edge.
    unpivot_expr = "stack(2, 'square_meters', square_feet, 'bedrooms', bedrooms) AS (series, value)"
    binned_df = charts.group_histograms(
        complete_df.selectExpr("area", unpivot_expr), ["area", "series"], "value", bins
    )
    edges = {
        name: F.when(
            F.col("series") == "square_meters", square_meters(F.col(name))
        ).otherwise(F.col(name))
        for name in ("lower_edge", "upper_edge")
    }
    density = F.try_divide("share", F.col("upper_edge") - F.col("lower_edge"))
    return binned_df.withColumns(edges).withColumn("density", density).drop("share")


def area_bedroom_price_boxes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of home prices by area and bedroom count, with a row for each outlier price."""
    boxplots_df = charts.box_outliers(
        _read_homes(spark, tables), ["area", "bedrooms"], "price"
    )
    return boxplots_df.withColumnRenamed("value_count", "price_count")


def area_correlation_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each area's correlation matrix of price and its predictors, using complete cases only."""
    correlations_df = group_correlations(
        _read_homes(spark, tables), _VARIABLES, ["area"]
    )
    return correlations_df.select(
        "area",
        "variable_a",
        "variable_b",
        F.col("rows").alias("home_count"),
        "correlation",
    )


def area_price_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit three linear price models per area, reporting each coefficient's standard error, p-value and 95% CI."""

    def compute_coefficients(group: dict) -> Iterator[tuple]:
        fit = fit_least_squares(
            Moments(_VARIABLES, *summary_from_row(group)),
            PRICE_MODELS[group["model"]],
            "price",
        )
        if fit and fit.has_residual:
            for term, *stats in fit.coefficient_table():
                yield group["area"], group[
                    "model"
                ], term, fit.count, *stats, fit.r2, fit.adjusted_r2

    def build_model_struct(model: str, predictors: Sequence[str]) -> Column:
        """Build a model's input struct, setting unused predictors to 0 so their nulls do not exclude rows."""
        values = [
            (F.col(name) if name in predictors else F.lit(0)).cast("double").alias(name)
            for name in PRICE_PREDICTORS
        ]
        return F.struct(F.lit(model).alias("model"), *values)

    model_inputs = F.inline(
        F.array(
            *[
                build_model_struct(model, predictors)
                for model, predictors in PRICE_MODELS.items()
            ]
        )
    )
    moments_df = group_moments(
        _read_homes(spark, tables).select("area", "price", model_inputs),
        _VARIABLES,
        ["area", "model"],
    )
    schema = """
        area string, model string, term string, home_count bigint, estimate double, std_error double, t_value double,
        p_value double, ci_low double, ci_high double, r2 double, adjusted_r2 double
    """
    return map_summaries(moments_df, compute_coefficients, schema)


def price_stepwise_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Run bidirectional stepwise selection of price predictors by AIC, returning one row per area and step."""

    def select_predictors(group: dict) -> Iterator[tuple]:
        moments = Moments(_VARIABLES, *summary_from_row(group))
        full_fit = fit_least_squares(moments, PRICE_PREDICTORS, "price")
        if full_fit and full_fit.has_residual:
            steps = stepwise_search(
                PRICE_PREDICTORS,
                moments.count,
                lambda terms: fit_size(moments, terms, "price"),
                allow_adding=True,
            )
            for index, step in enumerate(steps):
                yield group[
                    "area"
                ], index, step.action, step.term, step.terms, step.rss, step.aic

    schema = "area string, step int, action string, variable string, variables array<string>, rss double, aic double"
    return map_summaries(
        group_moments(_read_homes(spark, tables), _VARIABLES, ["area"]),
        select_predictors,
        schema,
    )


def _read_homes(spark: SparkSession, tables: str) -> DataFrame:
    return select_homes(read_listings(spark, tables))


def _read_listings_below_price(
    spark: SparkSession, tables: str, price_below: float
) -> DataFrame:
    return read_listings(spark, tables).filter(
        (F.col("price") < price_below) & is_city_postcode(F.col("zipcode"))
    )


def _compute_area_stats(homes_df: DataFrame) -> DataFrame:
    return homes_df.groupBy("area").agg(
        F.count("*").alias("home_count"),
        F.avg("price").alias("mean_price"),
        F.avg("square_meters").alias("mean_square_meters"),
    )


def _shortlist_price() -> Column:
    return F.when(F.col("home_count") > SHORTLIST_MIN_HOMES, F.col("mean_price"))
