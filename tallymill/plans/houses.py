"""Linear models of house sale prices, and chart data by year built."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import grid_value
from tallymill.models.linear import gradient_descent, fit_least_squares
from tallymill.models.metrics import regression_report
from tallymill.operators.columns import filter_by_ranges
from tallymill.operators.moments import drop_incomplete_rows, moments
from tallymill.operators.sampling import holdout_split
from tallymill.sources.files import read_csv
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable
from tallymill.sources.tables import HOUSES_SCHEMA, read_table

AREA, PRICE = "gr_liv_area", "sale_price"
PLAUSIBLE_RANGES = ((PRICE, 50_000, 10_000_000_000), (AREA, 0, 4_000))
LINE_POINTS = 1000
LINE_MARGIN = 500
# Initial intercept and slope for gradient descent.
INITIAL_WEIGHTS = (0.69646919, 0.28613933)
# The chart's line series covers this inclusive year range and plots age as years since SERIES_ORIGIN.
SERIES_YEARS, SERIES_ORIGIN = (1998, 2019), 1974
# Axis padding below the lowest bar and above the highest bar.
AXIS_MARGINS = (18, 20)


def run_house_regression(
    spark: SparkSession,
    csv_path: str,
    ranges: Sequence[tuple[str, float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Return the regression line of sale price on living area for houses in a CSV export within all ``ranges``."""
    columns = list(dict.fromkeys([AREA, PRICE, *(name for name, _, _ in ranges)]))
    return compute_regression_line(
        filter_by_ranges(
            read_csv(spark, csv_path, HOUSES_SCHEMA, columns=columns), ranges
        )
    )


def compute_regression_line(houses: DataFrame) -> DataFrame:
    """Return points on the least-squares line, extending ``LINE_MARGIN`` beyond the observed living areas.

    The result is empty unless there are more houses than coefficients and living area has non-zero variance.
    """
    spark = houses.sparkSession
    stats = moments(houses, [AREA, PRICE])
    model = fit_least_squares(stats, [AREA], PRICE)
    if model is None or model.freedom < 1:
        model_fields = (
            "predicted_price double, intercept double, slope double, house_count bigint"
        )
        return create_inline_dataframe(
            spark, [], f"point int, living_area double, {model_fields}"
        )
    area = grid_value(
        F.col("id"),
        float(stats.low[0]) - LINE_MARGIN,
        float(stats.high[0]) + LINE_MARGIN,
        LINE_POINTS,
    )
    return (
        spark.range(LINE_POINTS)
        .withColumn(AREA, area)
        .select(
            F.col("id").cast("int").alias("point"),
            F.col(AREA).alias("living_area"),
            model.prediction().alias("predicted_price"),
            F.lit(model.intercept).alias("intercept"),
            F.lit(float(model.weights[0])).alias("slope"),
            F.lit(model.count).cast("bigint").alias("house_count"),
        )
    )


def house_gradient_descent_job(
    spark: SparkSession,
    tables: str,
    start: Sequence[float] = INITIAL_WEIGHTS,
    learning_rate: float = 0.01,
    steps: int = 2000,
) -> DataFrame:
    """Fit sale price on standardised living area by gradient descent and return the loss and weights per step."""
    stats = moments(read_table(spark, tables, "house_prices"), [AREA, PRICE])
    history = gradient_descent(stats, [AREA], PRICE, start, learning_rate, steps)
    return create_inline_dataframe(
        spark, history, "step int, loss double, intercept double, slope double"
    )


def house_regression_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return train and test metrics for a linear regression of sale price on living area and year built."""
    features = [AREA, "year_built"]
    houses = drop_incomplete_rows(
        read_table(spark, tables, "house_prices"), [*features, PRICE]
    )
    houses = houses.withColumn("split", holdout_split("house_id", 5))
    model = fit_least_squares(
        moments(houses.filter("split = 'train'"), [*features, PRICE]), features, PRICE
    )
    predictions = houses.filter(F.lit(model is not None)).withColumn(
        "predicted", model.prediction() if model else F.lit(0.0)
    )
    metric_columns = (
        "sse",
        "mse",
        "rmse",
        "mae",
        "median_abs_error",
        "r2",
        "mean_predicted",
        "mean_actual",
    )
    report = regression_report(predictions, PRICE, "predicted", ["split"])
    return report.select(
        "split", F.col("row_count").alias("house_count"), *metric_columns
    )


def house_year_series_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Build chart data: house counts per year built (bars), a generated age series (line) and axis limits."""
    houses = read_table(spark, tables, "house_prices").dropna(subset=["year_built"])
    counts = durable(
        houses.groupBy("year_built").agg(F.count("*").alias("house_count"))
    )
    axis_range = counts.agg(
        F.min("house_count") - AXIS_MARGINS[0], F.max("house_count") + AXIS_MARGINS[1]
    ).first()
    year = F.col("id").cast("int")
    series = spark.range(SERIES_YEARS[0], SERIES_YEARS[1] + 1)
    series = series.select(
        year.alias("year_built"), (year - SERIES_ORIGIN).alias("series_age")
    )
    limits = {
        name: F.lit(limit).cast("bigint")
        for name, limit in zip(("axis_low", "axis_high"), axis_range)
    }
    return counts.join(series, "year_built", "left").withColumns(
        {"on_line": F.col("series_age").isNotNull(), **limits}
    )
