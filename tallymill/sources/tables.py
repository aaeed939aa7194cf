"""Schema definitions for all tables, and a reader for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import nullify_non_finite

LISTINGS_SCHEMA = """
    id bigint, listing_url string, scrape_id bigint, last_scraped string, name string, summary string, space string,
    description string, experiences_offered string, neighborhood_overview string, notes string, transit string,
    access string, interaction string, house_rules string, thumbnail_url string, medium_url string,
    picture_url string, xl_picture_url string, host_id bigint, host_url string, host_name string, host_since string,
    host_location string, host_about string, host_response_time string, host_response_rate double,
    host_acceptance_rate string, host_thumbnail_url string, host_picture_url string, host_neighbourhood string,
    host_listings_count double, host_total_listings_count double, host_verifications string, street string,
    neighbourhood string, neighbourhood_cleansed string, neighbourhood_group_cleansed string, city string,
    state string, zipcode string, market string, smart_location string, country_code string, country string,
    latitude double, longitude double, property_type string, room_type string, accommodates int, bathrooms double,
    bedrooms double, beds double, bed_type string, amenities string, square_feet double, price double,
    weekly_price double, monthly_price double, security_deposit double, cleaning_fee double, guests_included int,
    extra_people double, minimum_nights int, maximum_nights int, calendar_updated string, has_availability string,
    availability_30 int, availability_60 int, availability_90 int, availability_365 int, calendar_last_scraped string,
    number_of_reviews int, first_review string, last_review string, review_scores_rating double,
    review_scores_accuracy double, review_scores_cleanliness double, review_scores_checkin double,
    review_scores_communication double, review_scores_location double, review_scores_value double, license string,
    jurisdiction_names string, cancellation_policy string, calculated_host_listings_count double,
    reviews_per_month double, geolocation string, features string
"""
TOPIC_RECORDS_SCHEMA = (
    "message_id bigint, arrived_at timestamp, antenna_key string, value string"
)
MESSAGES_SCHEMA = (
    "timestamp timestamp, id string, antenna_id string, bytes bigint, app string"
)
ARCHIVED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, year int, month int, day int, hour int"
USERS_SCHEMA = "id string, name string, email string, quota bigint"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
HOUSES_SCHEMA = """
    house_id bigint, district string, lot_area int, overall_qual int, year_built int, gr_liv_area int, sale_price int
"""
REVIEWS_SCHEMA = """
    review_id bigint, reviewer_id string, product_id string, review_text string, overall double, helpful array<int>,
    unix_review_time bigint
"""

SCHEMAS = {
    "antenna_messages": TOPIC_RECORDS_SCHEMA,
    "antenna_archive": ARCHIVED_MESSAGES_SCHEMA,
    "user_metadata": USERS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "new_listings": LISTINGS_SCHEMA,
    "listing_images": "listing_id bigint, was_loaded int, height int, width int, pixels binary",
    "grey_images": "image_id bigint, height int, width int, pixels binary",
    "house_prices": HOUSES_SCHEMA,
    "product_reviews": REVIEWS_SCHEMA,
    "stop_words": "word string",
    "word_lemmas": "token string, pos string, lemma string, usual boolean",
    "pages": "page_id bigint, url string, html string",
    "embeddings": EMBEDDINGS_SCHEMA,
    "clustered_embeddings": EMBEDDINGS_SCHEMA,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "part": "p_partkey bigint, p_retailprice double",
}

# Traffic store tables.
TOTALS_SCHEMA = "timestamp timestamp, id string, value bigint, type string"
RESULT_TABLES = {
    "bytes": TOTALS_SCHEMA,
    "bytes_hourly": TOTALS_SCHEMA,
    "user_quota_limit": "email string, usage bigint, quota bigint, timestamp timestamp",
    "metadata": MESSAGES_SCHEMA,
}
USER_TABLE = "user_metadata"
STANDARD_TABLES = {**RESULT_TABLES, USER_TABLE: USERS_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory.

    Timestamps without a time zone are interpreted as UTC. NaN and infinite values are replaced with null.
    """
    return nullify_non_finite(
        spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
    )
