"""Bloom-style join prefilter that drops most non-matching rows before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words. The bound is independent of the data, so the bitmap is safe to broadcast.
BITMAP_WORDS = 1 << 17


def prefilter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return all ``rows`` whose ``key`` appears in the same column of ``keys_df``, plus some false positives.

    Each key sets one bit. The false positive rate is low up to about a million keys; far beyond that, all rows pass.
    """
    word_idx = F.pmod(F.xxhash64(key), F.lit(BITMAP_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(key))
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        "semi",
    )
