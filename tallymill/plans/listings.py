"""Loading, profiling, cleaning and scaling the listings export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import square_meters
from tallymill.operators import association, charts, correlation, profile, sampling
from tallymill.operators.columns import drop_columns, numeric_columns, filter_by_rules
from tallymill.operators.encoding import Scaler
from tallymill.operators.parallel import ensure_parallelism
from tallymill.plans.listing_views import (
    FREE_TEXT_COLUMNS,
    IDENTIFIERS,
    NUMERIC_FEATURES,
    AUXILIARY_NUMERIC_COLUMNS,
    SPARSE_COLUMNS,
    read_listings,
    repair_postcode,
)
from tallymill.plans.price_features import PRICE_RANGE
from tallymill.sources.files import read_csv, write_csv, write_table
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import resolve_output_folder
from tallymill.sources.tables import LISTINGS_SCHEMA

STRONG_ASSOCIATION_THRESHOLD = 0.85
SPLIT_FRACTIONS = {"train": 0.68, "validation": 0.12, "test": 0.20}


def run_listing_ingest(
    spark: SparkSession, csv_path: str, table_path: str
) -> DataFrame:
    """Ingest the semicolon-delimited export into a typed table. Fails if the header does not match the schema."""
    return write_table(
        read_csv(spark, csv_path, LISTINGS_SCHEMA, ";", multiline=True), table_path
    )


def listing_column_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each column's type, null rate and distinct count, ranked by null count."""
    return profile.audit_columns(read_listings(spark, tables))


def listing_numeric_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for numeric non-identifier columns."""
    listings = drop_columns(read_listings(spark, tables), IDENTIFIERS)
    return profile.compute_numeric_profile(listings, numeric_columns(listings))


def listing_approximate_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts per column, for quick profiling of very large exports."""
    return profile.compute_approximate_profile(read_listings(spark, tables))


def listing_column_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mode of each column, excluding identifiers and free text."""
    listings = drop_columns(
        read_listings(spark, tables), IDENTIFIERS + FREE_TEXT_COLUMNS
    )
    return profile.compute_column_modes(listings, listings.columns)


def listing_outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute interquartile range (IQR) fences and outlier counts for price and the numeric features."""
    return profile.compute_outlier_fences(
        read_listings(spark, tables), ["price", *NUMERIC_FEATURES]
    )


def listing_column_screening(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report which columns to drop before modelling and why; write the retained columns to ``<output>/screened``."""
    output = resolve_output_folder(spark, output, "screening")
    listings = read_listings(spark, tables)
    candidate_columns = drop_columns(listings, IDENTIFIERS + FREE_TEXT_COLUMNS).columns
    results = profile.screen_columns(
        listings,
        candidate_columns,
        "price",
        max_correlation=STRONG_ASSOCIATION_THRESHOLD,
    )
    selected_columns = [name for name, _, verdict, _ in results if verdict == "keep"]
    write_table(listings.select("id", "price", *selected_columns), f"{output}/screened")
    return create_inline_dataframe(
        spark,
        results,
        "column_name string, null_count bigint, verdict string, collinear_with string",
    )


def listing_postcode_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's original and repaired postcode with the outcome: 'kept', 'repaired' or 'missing'."""
    postcode = F.col("postcode")
    outcome = (
        F.when(postcode.isNull(), "missing")
        .when(postcode == F.col("zipcode"), "kept")
        .otherwise("repaired")
    )
    return _read_listings_with_postcode(spark, tables).select(
        "id", "zipcode", postcode, outcome.alias("outcome")
    )


def listing_frequency_extremes(
    spark: SparkSession, tables: str, levels: int = 5
) -> DataFrame:
    """Return the most and least frequent postcodes, areas and room types among listings with a valid postcode."""
    valid_listings = _read_listings_with_postcode(spark, tables).dropna(
        subset=["postcode"]
    )
    return profile.get_frequency_extremes(
        valid_listings, ["postcode", "neighbourhood_cleansed", "room_type"], levels
    )


def postcode_area_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count listings by postcode and area, with listing and area totals for each postcode."""
    locations = (
        _read_listings_with_postcode(spark, tables)
        .select("postcode", F.col("neighbourhood_cleansed").alias("area"))
        .dropna()
    )
    counts = locations.groupBy("postcode", "area").agg(
        F.count("*").alias("listing_count")
    )
    totals = counts.groupBy("postcode").agg(
        F.sum("listing_count").alias("postcode_listings"),
        F.count("*").cast("int").alias("postcode_areas"),
    )
    return counts.join(totals, "postcode")


def listing_range_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return listings that pass at least one range validation rule, along with the rules they fail."""
    size = square_meters(F.col("square_feet"))
    listings = read_listings(spark, tables).select(
        "id", "price", size.alias("square_meters"), "bedrooms"
    )
    rules = {
        "price_max": F.col("price") <= 100,
        "size_min": F.col("square_meters") > 0,
        "size_max": F.col("square_meters") <= 100,
        "bedrooms_min": F.col("bedrooms") > 0,
        "bedrooms_max": F.col("bedrooms") <= 3,
    }
    return filter_by_rules(listings, rules, keep="any").withColumn(
        "passes_all", F.size("failed_rules") == 0
    )


def listing_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute histograms of price and log price for listings within ``PRICE_RANGE``, and of positive floor sizes."""
    price = F.when(
        (F.col("price") > PRICE_RANGE[0]) & (F.col("price") < PRICE_RANGE[1]),
        F.col("price"),
    )
    size = square_meters(F.col("square_feet"))
    series = {
        "price": (price, 30),
        "log_price": (F.log10(price), 30),
        "square_meters": (F.when(size > 0, size), 40),
    }
    return charts.histograms(read_listings(spark, tables), series)


def price_box_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of nightly price for each room type."""
    box_stats = charts.box_summary(read_listings(spark, tables), ["room_type"], "price")
    return box_stats.withColumnRenamed("value_count", "price_count")


def listing_absolute_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the absolute correlation of each pair of numeric predictors, using pairwise-complete rows."""
    pairs = correlation.pairwise_correlations(
        read_listings(spark, tables), NUMERIC_FEATURES + AUXILIARY_NUMERIC_COLUMNS
    )
    correlations = create_inline_dataframe(
        spark,
        pairs,
        "column_a string, column_b string, pair_count bigint, correlation double",
    )
    return correlations.withColumn("abs_correlation", F.abs("correlation")).drop(
        "correlation"
    )


def listing_association_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the pairwise column association matrix.

    Writes strongly associated pairs, excluding perfect associations, to ``<output>/strong_pairs``.
    """
    output = resolve_output_folder(spark, output, "associations")
    listings = drop_columns(
        ensure_parallelism(read_listings(spark, tables), "id"),
        IDENTIFIERS + FREE_TEXT_COLUMNS + SPARSE_COLUMNS,
    )
    strength = F.abs("association")
    is_strong = (strength > STRONG_ASSOCIATION_THRESHOLD) & (strength < 1 - 1e-9)
    matrix = association.association_matrix(listings).withColumn("strong", is_strong)
    write_csv(
        matrix.filter("strong").drop("strong").coalesce(1),
        f"{output}/strong_pairs",
        ";",
    )
    return matrix


def listing_three_way_split(
    spark: SparkSession, tables: str, seed: int = 1234
) -> DataFrame:
    """Assign listings to train, validation and test sets using a reproducible random split."""
    return read_listings(spark, tables).select(
        "id", sampling.random_split("id", SPLIT_FRACTIONS, seed).alias("split")
    )


def listing_standard_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise the numeric features using the training set's mean and standard deviation."""
    df = read_listings(spark, tables).select(
        "id", sampling.holdout_split("id", 5).alias("split"), *NUMERIC_FEATURES
    )
    return Scaler.standard(df.filter("split = 'train'"), NUMERIC_FEATURES).apply(df)


def listing_minmax_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Min-max scale price and the numeric features for neural network input, using the training set's range."""
    columns = ["price", *NUMERIC_FEATURES]
    df = read_listings(spark, tables).select(
        "id", sampling.validation_split("id").alias("split"), *columns
    )
    return Scaler.min_max(df.filter("split = 'train'"), columns).apply(df)


def _read_listings_with_postcode(spark: SparkSession, tables: str) -> DataFrame:
    return read_listings(spark, tables).withColumn(
        "postcode", repair_postcode(F.col("zipcode"))
    )
