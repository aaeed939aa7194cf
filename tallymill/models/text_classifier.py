"""A naive Bayes text classifier that can be saved and loaded together with its term weighting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.bayes import GaussianBayes
from tallymill.operators.joins import Lookup, vocabulary_join
from tallymill.operators.terms import TfIdf, term_cells
from tallymill.sources.files import write_reports
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

WEIGHTINGS = ("counts", "tfidf")


@dataclass(frozen=True)
class TextClassifier:
    """A classifier for documents with a unique key and term counts in ``terms``.

    If ``tfidf`` is None, terms are weighted by their raw counts.
    """

    bayes: GaussianBayes
    tfidf: TfIdf | None

    @classmethod
    def fit(
        cls, train: DataFrame, key: str, label: str, weighting: str
    ) -> "TextClassifier":
        if weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {WEIGHTINGS}")
        tfidf = TfIdf.fit(train) if weighting == "tfidf" else None
        return cls(
            GaussianBayes.fit(train, _weight_terms(train, key, tfidf), label, "weight"),
            tfidf,
        )

    def score(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` with the ``probability`` of class 1 and the ``predicted`` class, which is 0 on a tie."""
        term_weights = _weight_terms(documents, key, self.tfidf).select(
            key, "term", "weight"
        )
        if self.tfidf and not self.bayes.terms.is_small:
            term_weights = durable(term_weights)
        scored = self.bayes.score(documents.drop("terms"), term_weights, key, "weight")
        return scored.withColumn("predicted", (F.col("log_odds") > 0).cast("int")).drop(
            "log_odds"
        )

    def known_counts(self, documents: DataFrame, key: str) -> DataFrame:
        """Count in-vocabulary term occurrences per document as ``known_count``, omitting documents with none."""
        known_terms = vocabulary_join(
            term_cells(documents), self.bayes.terms, "term", "semi"
        )
        return known_terms.groupBy(key).agg(
            F.sum("frequency").cast("int").alias("known_count")
        )

    def save(self, path: str) -> None:
        spark = self.bayes.terms.rows.sparkSession
        bayes = self.bayes
        metadata = [(bayes.bias, bayes.discriminates, self.tfidf is not None)]
        summary = create_inline_dataframe(
            spark, metadata, "bias double, discriminates boolean, has_tfidf boolean"
        )
        tfidf_tables = {"idf": self.tfidf.vocabulary.rows} if self.tfidf else {}
        write_reports(path, summary=summary, terms=bayes.terms.rows, **tfidf_tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        bias, discriminates, has_tfidf = spark.read.parquet(f"{path}/summary").first()
        bayes = GaussianBayes(
            Lookup.measured(spark.read.parquet(f"{path}/terms")), bias, discriminates
        )
        return cls(
            bayes,
            (
                TfIdf(Lookup.measured(spark.read.parquet(f"{path}/idf")))
                if has_tfidf
                else None
            ),
        )


def _weight_terms(documents: DataFrame, key: str, tfidf: TfIdf | None) -> DataFrame:
    return (
        tfidf.apply(documents, key)
        if tfidf
        else term_cells(documents).withColumn("weight", F.col("frequency"))
    )
