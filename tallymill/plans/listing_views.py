"""Column groups and cleaned views of the listings export, shared across reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import null_if_out_of_range, square_meters
from tallymill.sources.tables import read_table

IDENTIFIERS = """
    id scrape_id host_id listing_url last_scraped thumbnail_url medium_url picture_url xl_picture_url host_url
    host_thumbnail_url host_picture_url
""".split()
FREE_TEXT_COLUMNS = """
    name summary space description neighborhood_overview notes transit access interaction house_rules host_name
    host_about host_response_time host_verifications calendar_last_scraped features
""".split()
SPARSE_COLUMNS = "has_availability host_acceptance_rate jurisdiction_names license square_feet".split()
# Auxiliary columns are largely redundant with the model features, so the price models exclude them.
AUXILIARY_NUMERIC_COLUMNS = """
    availability_60 availability_90 host_response_rate host_listings_count calculated_host_listings_count
    review_scores_rating review_scores_accuracy review_scores_cleanliness review_scores_checkin
    review_scores_communication review_scores_location
""".split()
AUXILIARY_CATEGORICAL_COLUMNS = """
    neighbourhood neighbourhood_cleansed neighbourhood_group_cleansed host_neighbourhood street city state zipcode
    market smart_location country_code country geolocation amenities calendar_updated first_review last_review
""".split()
NUMERIC_FEATURES = """
    host_total_listings_count latitude longitude accommodates bathrooms bedrooms beds weekly_price monthly_price
    security_deposit cleaning_fee guests_included extra_people minimum_nights maximum_nights availability_30
    availability_365 number_of_reviews review_scores_value reviews_per_month
""".split()
CATEGORICAL_FEATURES = "experiences_offered host_location property_type room_type bed_type cancellation_policy".split()
FLAT_NUMERIC_COLUMNS = """
    accommodates bathrooms bedrooms beds price guests_included extra_people review_scores_rating latitude longitude
""".split()

CITY = "Madrid"
ENTIRE_HOME = "Entire home/apt"
PLAUSIBLE_SQUARE_METERS = (20, 199)

POSTCODE_PREFIX = "28"
# Known postcode typos in the export, mapped to their corrections.
POSTCODE_REPAIRS = {
    "28002\n20882": "28002",
    "28002\n28002": "28002",
    "28051\n28051": "28051",
    "2804": "28004",
    "2805": "28005",
    "2815": "28015",
    "280013": "28013",
}


def read_listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listings")


def is_city_postcode(zipcode: Column) -> Column:
    return zipcode.startswith(POSTCODE_PREFIX) & (zipcode != POSTCODE_PREFIX)


def repair_postcode(zipcode: Column) -> Column:
    """Correct known postcode typos, returning null if the result is not a city postcode."""
    postcode = F.coalesce(
        *[
            F.when(zipcode == typo, corrected)
            for typo, corrected in POSTCODE_REPAIRS.items()
        ],
        zipcode
    )
    return F.when(is_city_postcode(postcode), postcode)


def select_homes(listings: DataFrame) -> DataFrame:
    """Select entire homes with a city postcode and an official neighbourhood.

    Adds that neighbourhood as ``area`` and the advertised size as ``square_meters``.
    """
    area = F.col("neighbourhood_cleansed")
    homes = listings.filter(
        (F.col("room_type") == ENTIRE_HOME)
        & is_city_postcode(F.col("zipcode"))
        & area.isNotNull()
    )
    return homes.withColumns(
        {"area": area, "square_meters": square_meters(F.col("square_feet"))}
    )


def select_flats(listings: DataFrame, city: str = CITY) -> DataFrame:
    """Select entire homes in ``city`` with a non-empty neighbourhood.

    ``square_meters`` equals ``stated_size`` within the plausible range and is null otherwise.
    """
    is_flat = (
        (F.col("city") == city)
        & (F.col("room_type") == ENTIRE_HOME)
        & (F.col("neighbourhood") != "")
    )
    size = square_meters(F.col("square_feet"))
    size_columns = size.alias("stated_size"), null_if_out_of_range(
        size, *PLAUSIBLE_SQUARE_METERS
    ).alias("square_meters")
    return listings.filter(is_flat).select(
        "id", "neighbourhood", *FLAT_NUMERIC_COLUMNS, *size_columns
    )
