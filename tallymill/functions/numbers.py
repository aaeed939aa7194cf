"""Small numeric column expressions."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SQUARE_METERS_PER_SQUARE_FOOT = 0.092903


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so dots and spaces in export headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def square_meters(square_feet: Column) -> Column:
    return square_feet * SQUARE_METERS_PER_SQUARE_FOOT


def null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    """Return ``value`` if it is between ``low`` and ``high`` inclusive, otherwise null."""
    return F.when(value.between(low, high), value)


def total(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms, F.lit(0.0))


def linear_combination(
    weights: Mapping[str, float], centres: Mapping[str, float]
) -> Column:
    """Return the sum of weight * (column - centre). Centring first preserves precision for columns such as latitude."""
    terms = [
        f"({quoted(name)} - {float(centres[name])}D) * {float(weight)}D"
        for name, weight in weights.items()
    ]
    return F.expr(" + ".join(terms) or "0D")


def grid_value(index: Column, low: float, high: float, num_points: int) -> Column:
    """Return the value at 0-based ``index`` in an evenly spaced grid from ``low`` to ``high`` inclusive."""
    return F.when(index == num_points - 1, float(high)).otherwise(
        float(low) + index * ((high - low) / (num_points - 1))
    )


def dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two numeric arrays, or null if either is all zeros."""
    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two numeric arrays."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
