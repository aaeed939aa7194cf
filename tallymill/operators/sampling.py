"""Deterministic key-based splits and samples, reproducible across reruns, retries and file layouts."""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import top_per_group


def uniform_hash(key: str | Column, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def random_split(key: str, fractions: Mapping[str, float], seed: int) -> Column:
    """Assign each row to a named split with the given probabilities."""
    if not math.isclose(sum(fractions.values()), 1):
        raise ValueError("the shares must add up to 1")
    *split_bounds, (last_split, _) = zip(
        fractions, itertools.accumulate(fractions.values())
    )
    return F.coalesce(
        *[
            F.when(uniform_hash(key, seed) < bound, name)
            for name, bound in split_bounds
        ],
        F.lit(last_split)
    )


def holdout_split(key: str, modulus: int) -> Column:
    """Assign 'test' if the key is a multiple of ``modulus``, else 'train', so other tools can reproduce the split."""
    return F.when(F.col(key) % modulus == 0, "test").otherwise("train")


def validation_split(key: str) -> Column:
    """Assign 'train' (68%), 'validation' (12%) or 'test' (20%). The test set matches ``holdout_split(key, 5)``."""
    return F.when(F.pmod(key, 25).between(1, 3), "validation").otherwise(
        holdout_split(key, 5)
    )


def holdout_fold(key: str, modulus: int, num_folds: int) -> Column:
    """Assign ``holdout_split`` training rows to cross-validation folds, round-robin by block between test keys."""
    return (F.pmod(key, modulus * num_folds) / modulus).cast("int")


def random_fold(key: str, num_folds: int, seed: int) -> Column:
    return (uniform_hash(key, seed) * num_folds).cast("int")


def mark_balanced_sample(
    df: DataFrame, label_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Add ``in_sample``, flagging exactly ``sample_size`` random rows per label, or all rows if there are fewer.

    Rows with a null label are dropped. Only each label's cutoff is joined back, which avoids sorting the input.
    """
    sort_key = F.struct(uniform_hash(key, seed).alias("draw"), key)
    hashed_df = df.dropna(subset=[label_col]).select(
        label_col, uniform_hash(key, seed).alias("draw"), key
    )
    sample_df = top_per_group(hashed_df, [label_col], ["draw", key], sample_size)
    cutoffs_df = sample_df.groupBy(label_col).agg(
        F.max(F.struct("draw", key)).alias("_last")
    )
    return lookup_join(df, cutoffs_df, label_col).select(
        *df.columns, (sort_key <= F.col("_last")).alias("in_sample")
    )
