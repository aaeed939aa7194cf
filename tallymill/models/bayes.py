"""Binary Gaussian naive Bayes on a sparse matrix of ``(document, term, value)`` entries.

The log odds of class 1 are a bias, which assumes all terms are absent, plus a quadratic in each value present.
The model therefore has one row per term, and neither it nor the matrix is densified or collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import Lookup, vocabulary_join
from tallymill.sources.scratch import durable

CLASSES = (0, 1)
# Fraction of the largest variance that is added to every variance to keep it non-zero.
VARIANCE_SMOOTHING = 1e-9
_ROUNDING_NOISE = 1e-24


@dataclass(frozen=True)
class GaussianBayes:
    """A fitted binary Gaussian naive Bayes model.

    ``terms`` holds each term's ``quadratic`` and ``linear`` weights, and ``bias`` is the log odds of a document with
    no terms. ``discriminates`` is true if the training data had both classes and a term with non-zero variance.
    """

    terms: Lookup
    bias: float
    discriminates: bool

    @classmethod
    def fit(
        cls, documents: DataFrame, features: DataFrame, label_col: str, value_col: str
    ) -> "GaussianBayes":
        """Fit the model. ``documents`` must include those with no features; both inputs need a 0/1 ``label_col``."""
        class_counts = documents.agg(
            *[F.count_if(F.col(label_col) == label) for label in CLASSES]
        ).first()
        term_stats = durable(
            _class_distributions(features, label_col, value_col, class_counts)
        )
        max_variance = _largest_variance(term_stats, class_counts) or 0.0
        has_variance = max_variance > _ROUNDING_NOISE
        smoothing = VARIANCE_SMOOTHING * (max_variance if has_variance else 1.0)

        mean0, mean1 = F.col("mean0"), F.col("mean1")
        variance0 = F.col("variance0") + smoothing
        variance1 = F.col("variance1") + smoothing
        term_bias = (
            F.log(variance0 / variance1)
            + mean0 * mean0 / variance0
            - mean1 * mean1 / variance1
        ) / 2
        weights = term_stats.select(
            "term",
            ((1 / variance0 - 1 / variance1) / 2).alias("quadratic"),
            (mean1 / variance1 - mean0 / variance0).alias("linear"),
        )
        bias = _prior_log_odds(class_counts) + (
            term_stats.agg(F.sum(term_bias)).first()[0] or 0.0
        )
        return cls(Lookup.measured(weights), bias, all(class_counts) and has_variance)

    def score(
        self, documents: DataFrame, features: DataFrame, key_col: str, value_col: str
    ) -> DataFrame:
        """Add the ``log_odds`` and ``probability`` of class 1 to each document. Unknown terms are ignored."""
        term_score_sum = F.sum(
            F.col(value_col) * (F.col("quadratic") * F.col(value_col) + F.col("linear"))
        )
        sums = (
            vocabulary_join(features, self.terms, "term")
            .groupBy(key_col)
            .agg(term_score_sum.alias("log_odds"))
        )
        scored = documents.join(sums, key_col, "left").withColumn(
            "log_odds", F.zeroifnull("log_odds") + self.bias
        )
        return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))


def _class_distributions(
    features: DataFrame, label_col: str, value_col: str, class_counts: Sequence[int]
) -> DataFrame:
    """Compute each term's per-class mean and variance over all documents, treating absent terms as 0."""
    aggregations = []
    for label in CLASSES:
        class_value = F.when(F.col(label_col) == label, F.col(value_col))
        density = F.count(class_value) / max(class_counts[label], 1)
        mean = F.zeroifnull(F.avg(class_value))
        variance = density * (
            F.zeroifnull(F.var_pop(class_value)) + (1 - density) * mean * mean
        )
        aggregations += [
            (density * mean).alias(f"mean{label}"),
            variance.alias(f"variance{label}"),
        ]
    return features.groupBy("term").agg(*aggregations)


def _largest_variance(
    term_stats: DataFrame, class_counts: Sequence[int]
) -> float | None:
    """Return the maximum total variance (within-class plus between-class) of any term."""
    prior0, prior1 = (count / max(sum(class_counts), 1) for count in class_counts)
    within_variance = prior0 * F.col("variance0") + prior1 * F.col("variance1")
    between_variance = prior0 * prior1 * (F.col("mean1") - F.col("mean0")) ** 2
    return term_stats.agg(F.max(within_variance + between_variance)).first()[0]


def _prior_log_odds(class_counts: Sequence[int]) -> float:
    if all(class_counts):
        return math.log(class_counts[1] / class_counts[0])
    return math.inf if class_counts[1] else -math.inf
