"""Feature tables for the price models, with and without photos."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import days_apart
from tallymill.functions.pixels import is_whole_photo, scaled_pixels
from tallymill.operators.columns import drop_columns, filter_by_ranges
from tallymill.operators.encoding import TableEncoder
from tallymill.operators.parallel import run_concurrently, ensure_parallelism
from tallymill.operators.profile import compute_outlier_fences
from tallymill.operators.sampling import holdout_split
from tallymill.plans import listing_views as views
from tallymill.sources.files import read_csv, write_csv, write_table
from tallymill.sources.scratch import durable, resolve_output_folder
from tallymill.sources.tables import LISTINGS_SCHEMA, read_table

# Exclusive bounds on modelled prices; all other prices are treated as outliers.
PRICE_RANGE = (30, 140)
# Reference date for computing host tenure.
EXPORT_DATE = datetime.date(2017, 12, 31)
HOLDOUT_MODULUS = 5

FEATURES = [*views.NUMERIC_FEATURES, *views.CATEGORICAL_FEATURES, "host_days"]
UNUSED_COLUMNS = [
    *(name for name in views.IDENTIFIERS if name != "id"),
    *views.FREE_TEXT_COLUMNS,
    *views.SPARSE_COLUMNS,
    *views.AUXILIARY_NUMERIC_COLUMNS,
    *views.AUXILIARY_CATEGORICAL_COLUMNS,
]


@dataclass(frozen=True)
class PriceFeatures:
    """``encoded`` holds all listings with their ``split``; ``encoder`` is fitted on the training split only."""

    encoder: TableEncoder
    encoded: DataFrame

    @classmethod
    def of(cls, raw_df: DataFrame) -> "PriceFeatures":
        """Split and encode the output of ``select_raw_features``."""
        raw_df = raw_df.select(
            "id",
            holdout_split("id", HOLDOUT_MODULUS).alias("split"),
            "price",
            *FEATURES,
        )
        encoder = _fit_encoder(raw_df.filter("split = 'train'"))
        return cls(encoder, encoder.apply(ensure_parallelism(raw_df, "id")))

    @property
    def rows(self) -> DataFrame:
        """The encoded listings used for modelling, excluding price outliers."""
        return _drop_price_outliers(self.encoded)

    @cached_property
    def model_input(self) -> DataFrame:
        """``rows``, materialised once. Features with no training values become a constant, which affects no model."""
        return durable(self.rows.fillna(0, self.encoder.unfilled))


def select_raw_features(listings: DataFrame) -> DataFrame:
    """Select the id, price and feature columns, before imputation and encoding."""
    pruned_df = drop_columns(listings, UNUSED_COLUMNS)
    return pruned_df.withColumn(
        "host_days", days_apart(F.col("host_since"), EXPORT_DATE)
    ).select("id", "price", *FEATURES)


def run_price_features(spark: SparkSession, export_path: str, output: str) -> DataFrame:
    """Build the price features from a semicolon-delimited export.

    Writes ``train`` and ``test`` under ``output`` as semicolon-delimited files. Also writes ``price_fences``, the
    quartiles and outlier fences of the training prices, for checking the fixed price range against the data.
    """
    listings = read_csv(
        spark, export_path, LISTINGS_SCHEMA, ";", multiline=True, keep_empty_text=True
    )
    features = PriceFeatures.of(durable(select_raw_features(listings)))
    encoded_df = durable(_cast_host_days_to_int(features.encoded))
    filtered_df = _drop_price_outliers(encoded_df)
    write_tasks = [
        lambda: write_csv(
            filtered_df.filter("split = 'train'").drop("split"), f"{output}/train", ";"
        ),
        lambda: write_csv(
            filtered_df.filter("split = 'test'").drop("split"), f"{output}/test", ";"
        ),
        lambda: write_table(
            compute_outlier_fences(encoded_df.filter("split = 'train'"), ["price"]),
            f"{output}/price_fences",
        ),
    ]
    run_concurrently(lambda task: task(), write_tasks)
    return filtered_df


def read_loaded_photos(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "listing_images")
        .filter("was_loaded = 1")
        .drop("was_loaded")
    )


def encode_listings_with_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Impute and encode the features of listings with a loaded photo, fitting the encoder on those listings."""
    ids_with_photos = read_loaded_photos(spark, tables).select(
        F.col("listing_id").alias("id")
    )
    raw_df = durable(
        ensure_parallelism(
            select_raw_features(views.read_listings(spark, tables)), "id"
        ).join(ids_with_photos, "id", "semi")
    )
    return _cast_host_days_to_int(
        _drop_price_outliers(_fit_encoder(raw_df).apply(raw_df))
    )


def listing_image_dataset_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the dataset for image models and return its features with the MD5 hash of each stored photo.

    Writes the features to ``<output>/rows`` as CSV and the photos of exactly the same listings to ``<output>/photos``.
    The listing id is the join key, so row order does not matter in either table.
    """
    output = resolve_output_folder(spark, output, "image-dataset")
    features_df = durable(encode_listings_with_photos(spark, tables))
    write_csv(features_df, f"{output}/rows")
    photos = read_loaded_photos(spark, tables).join(
        features_df.select(F.col("id").alias("listing_id")), "listing_id", "semi"
    )
    stored_photos = write_table(photos, f"{output}/photos")
    return features_df.join(
        stored_photos.select(
            F.col("listing_id").alias("id"), F.md5("pixels").alias("pixels_md5")
        ),
        "id",
    )


def image_pixel_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loaded photos as row-major RGB tensors scaled to [0, 1]."""
    photos = ensure_parallelism(
        read_loaded_photos(spark, tables).filter(is_whole_photo()), "listing_id"
    )
    return photos.select(
        "listing_id", "height", "width", scaled_pixels(F.col("pixels")).alias("scaled")
    )


def _fit_encoder(raw_df: DataFrame) -> TableEncoder:
    return TableEncoder.fit(
        raw_df,
        ["price", *views.NUMERIC_FEATURES, "host_days"],
        views.CATEGORICAL_FEATURES,
    )


def _drop_price_outliers(df: DataFrame) -> DataFrame:
    return filter_by_ranges(df, [("price", *PRICE_RANGE)], inclusive=False)


def _cast_host_days_to_int(df: DataFrame) -> DataFrame:
    return df.withColumn("host_days", F.col("host_days").cast("int"))
