"""Read directories of images and saved web pages as the ``listing_images`` and ``pages`` tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LISTING_ID_PATTERN = r"/([0-9]+)\.[^./]+\z"


def read_photos(spark: SparkSession, path: str) -> DataFrame:
    """Decode JPEG, PNG, GIF or BMP files named ``<listing id>.<format>``, skipping files with other names.

    A file that cannot be decoded, such as a corrupt download, has ``was_loaded`` set to 0 and no pixels.
    """
    raw_df = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("image.*")
    )
    images_df = raw_df.select(
        F.regexp_extract("origin", _LISTING_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("listing_id"),
        (F.col("height") > 0).cast("int").alias("was_loaded"),
        *[
            F.greatest(dimension, F.lit(0)).alias(dimension)
            for dimension in ("height", "width")
        ],
        _convert_to_rgb(F.col("data"), F.col("nChannels")).alias("pixels"),
    )
    return images_df.dropna(subset=["listing_id"])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as one page, with the file URI as ``url`` and a hash of the URI as ``page_id``."""
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    url = F.col("_metadata.file_path")
    return raw_df.select(
        F.xxhash64(url).alias("page_id"),
        url.alias("url"),
        F.make_valid_utf8("value").alias("html"),
    )


def _convert_to_rgb(data: Column, channels: Column) -> Column:
    """Convert Spark's decoded grayscale, BGR or BGRA pixel data to RGB."""

    def convert_image(image_bytes: bytes, num_channels: int) -> bytes:
        pixels = np.frombuffer(image_bytes, np.uint8).reshape(-1, max(num_channels, 1))
        return pixels[:, [2, 1, 0] if num_channels >= 3 else [0, 0, 0]].tobytes()

    @F.arrow_udf("binary")
    def convert_batch(images: pa.Array, channel_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(convert_image, images.to_pylist(), channel_counts.to_pylist()),
            images.type,
        )

    return convert_batch(data, channels)
