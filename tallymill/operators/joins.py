"""Lookup table joins that handle skewed join keys.

Broadcast decisions compare a lookup's measured size, rather than an optimiser estimate, with the session's broadcast
threshold. Every join falls back to a shuffle join for larger lookups.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.functions.numbers import quoted, total
from tallymill.operators.parallel import shuffle_partition_count
from tallymill.sources.scratch import durable

# A hot key fills more than a quarter of an average shuffle partition, and is split into salt buckets of that size.
SALT_BUCKETS_PER_PARTITION = 4
# Fraction of rows sampled to estimate key frequencies. The estimate only affects the plan; every row is joined.
KEY_SAMPLE_FRACTION = 0.01
# Returns a sample of a stream's rows as a static DataFrame.
KeySampler = Callable[[], DataFrame]

# Maximum number of fixed-width columns hashed to compute a row's salt.
_SALT_HASH_COLUMNS = 3
_FIXED_BYTES, _HEADER_BYTES = 8.0, 16.0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its measured row ``count`` and ``size`` in bytes."""

    rows: DataFrame
    count: int
    size: float

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a derived DataFrame to avoid recomputation, then measure its size."""
        return cls.measured(durable(df))

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Measure an already materialised table. Every join reads it again."""
        row_bytes = total(
            _estimate_bytes(F.col(quoted(field.name)), field.dataType)
            for field in df.schema
        )
        return cls(df, *df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())

    @property
    def is_small(self) -> bool:
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)


def lookup_join(
    fact_df: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
    probe: KeySampler | None = None,
) -> DataFrame:
    """Join a large table or stream to a snapshot of a lookup table. Supports inner, left, semi and anti joins.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its frequency, and only the lookup
    rows for those keys are replicated to every salt bucket. A stream's hot keys are detected from ``probe``, which is
    called only when the lookup is too large to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.is_small:
        return fact_df.join(F.broadcast(lookup.rows), join_keys, how)
    if fact_df.isStreaming and probe is None:
        raise ValueError(
            "a stream needs a probe to join a table that is too large to broadcast"
        )

    sides = fact_df, _align_key_types(fact_df, lookup.rows, join_keys)
    sample_df = probe() if probe else _sample_keys(fact_df, join_keys)
    hot_keys = F.broadcast(
        _find_hot_keys(
            sample_df,
            join_keys,
            SALT_BUCKETS_PER_PARTITION * shuffle_partition_count(fact_df),
        )
    )
    tagged_sides = (
        side.withColumn("_hash", F.xxhash64(*join_keys))
        .join(hot_keys, "_hash", "left")
        .drop("_hash")
        for side in sides
    )
    return _salted_join(*tagged_sides, join_keys, how)


def vocabulary_join(
    fact_df: DataFrame, vocabulary: Lookup, on: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` on a key, such as a word, where a few frequent values account for most rows.

    If the full vocabulary is too large to broadcast, its frequent keys are still broadcast and only rows with rare
    keys are shuffled. ``fact_df`` is then scanned three times, so derive it from a checkpoint.
    """
    if vocabulary.is_small or not vocabulary.count:
        return lookup_join(fact_df, vocabulary, on, how)
    max_broadcast_rows = (
        get_broadcast_threshold(fact_df.sparkSession)
        * vocabulary.count
        / vocabulary.size
    )
    num_buckets = max(
        max_broadcast_rows,
        SALT_BUCKETS_PER_PARTITION * shuffle_partition_count(fact_df),
    )
    hot_keys = F.broadcast(
        _find_hot_keys(_sample_keys(fact_df, [on]), [on], num_buckets)
    )

    def filter_by_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(hot_keys, F.xxhash64(on) == F.col("_hash"), join_type)

    hot_joined_df = lookup_join(
        filter_by_hot_keys(fact_df, "semi"),
        filter_by_hot_keys(vocabulary.rows, "semi"),
        on,
        how,
    )
    return hot_joined_df.unionByName(
        filter_by_hot_keys(fact_df, "anti").join(vocabulary.rows.hint("merge"), on, how)
    )


def _sample_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return fact_df.select(*join_keys).sample(KEY_SAMPLE_FRACTION, seed=0)


def _find_hot_keys(
    sample_df: DataFrame, join_keys: Sequence[str], num_buckets: float
) -> DataFrame:
    """Return the ``_hash`` and salt bucket count (``_pieces``) of each key with over 1/``num_buckets`` of the rows.

    Fewer than ``num_buckets`` keys can exceed that threshold in any dataset, so the result is safe to broadcast.
    """
    counts = durable(sample_df.groupBy(F.xxhash64(*join_keys).alias("_hash")).count())
    bucket_size = (counts.agg(F.sum("count")).first()[0] or 1) / num_buckets
    salt_buckets = F.ceil(F.col("count") / bucket_size).cast("int").alias("_pieces")
    return counts.filter(F.col("count") > bucket_size).select("_hash", salt_buckets)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on salted keys. On both sides, ``_pieces`` holds the key's salt bucket count; null means one bucket."""
    salt_buckets = F.coalesce("_pieces", F.lit(1))
    # Derive the salt from fixed-width column values and the partition ID. Both are stable across task retries, and
    # together they spread a key's rows whether those are identical or were co-located by an earlier shuffle.
    fixed_width_types = (NumericType, DateType, TimestampType, TimestampNTZType)
    hash_cols = [
        field.name
        for field in fact_df.schema
        if isinstance(field.dataType, fixed_width_types) and field.name not in join_keys
    ]
    salt_hash = (
        F.hash(*map(quoted, hash_cols[:_SALT_HASH_COLUMNS])).cast("bigint")
        + F.spark_partition_id()
    )
    fact_df = fact_df.withColumn(
        "_piece", F.pmod(salt_hash, salt_buckets).cast("int")
    ).drop("_pieces")
    lookup_df = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    ).drop("_pieces")
    return fact_df.join(lookup_df.hint("merge"), [*join_keys, "_piece"], how).drop(
        "_piece"
    )


def _align_key_types(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Cast lookup keys to the fact table's types, as hashes depend on type. Lossy casts become null and never match."""
    cast_keys = {
        key: F.col(key).try_cast(fact_df.schema[key].dataType) for key in join_keys
    }
    return lookup_df.withColumns(
        {key: F.when(value == F.col(key), value) for key, value in cast_keys.items()}
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + _HEADER_BYTES
    if isinstance(dtype, AtomicType):
        return F.lit(_FIXED_BYTES)
    if isinstance(dtype, StructType):
        return total(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    if not isinstance(dtype, ArrayType):
        raise TypeError(f"cannot measure a column of type {dtype.simpleString()}")
    if isinstance(dtype.elementType, NumericType):
        payload_bytes = F.array_size(value) * _FIXED_BYTES
    else:
        payload_bytes = F.aggregate(
            value,
            F.lit(0.0),
            lambda acc, element: acc + _estimate_bytes(element, dtype.elementType),
        )
    return F.zeroifnull(payload_bytes) + _HEADER_BYTES
