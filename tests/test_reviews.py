"""All reviews in these tests are synthetic."""

import collections
import gzip
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.functions.numbers import cosine
from tallymill.functions.stemming import porter_stem
from tallymill.models.bayes import GaussianBayes
from tallymill.plans import reviews, reviews_sql
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    write_tables,
)

# Words and their expected stems. Each pair exercises a different stemming rule.
STEMS = """
    caresses caress, ponies poni, ties ti, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
    motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, falling fall, hissing hiss,
    fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat, rational ration,
    conditional condit, digitizer digit, conformably conform, vietnamization vietnam, operator oper,
    decisiveness decis, hopefulness hope, sensibility sensibl, triplicate triplic, formative form, electrical electr,
    allowance allow, replacement replac, cement cement, adoption adopt, opinion opinion, probate probat, rate rate,
    cease ceas, controlling control, roll roll, generalizations gener, oscillators oscil, possibly possibli,
    apology apologi, syzygy syzygi, toying toi, as as, mp3s mp3, ies i
"""
TEXTS = [
    "The KNIVES aren't sharp.\nSaw <b>two</b> boxes! 3 < 4?No",
    "See https://shop.example.org/a?b=1, it's a well-made café &amp; more",
    "the the",
    " \t",
    "",
    None,
]
ROWS = [
    {"review_id": i + 1, "review_text": body, "overall": 3.5 + i % 2}
    for i, body in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lemmas = [
        ("knives", "n", "knife", True),
        ("saw", "n", "saw", False),
        ("saw", "v", "see", True),
        ("boxes", "n", "box", True),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("reviews"),
        product_reviews=[
            *ROWS,
            {"review_id": 10, "review_text": "unseen " * 150 + "the " * 150},
        ],
        stop_words=[{"word": word} for word in ("the", "a", "it's")],
        word_lemmas=[
            dict(zip(("token", "pos", "lemma", "usual"), lemma)) for lemma in lemmas
        ],
    )


@pytest.fixture
def export(tmp_path):
    lines = "\n".join(
        json.dumps(row) for row in [*ROWS, {"review_id": 10, "review_text": "unrated"}]
    )
    (tmp_path / "reviews.json.gz").write_bytes(gzip.compress(lines.encode()))
    return str(tmp_path / "reviews.json.gz")


def test_porter_stems():
    expected = dict(pair.split() for pair in STEMS.split(","))
    assert {word: porter_stem(word) for word in expected} == expected


def test_strip_inline_tags_preserves_long_runs_of_unclosed_tags(spark):
    unclosed_tags = "<a " * 60_000
    df = create_inline_dataframe(
        spark, [("<b>x</b> < y<br/>" + unclosed_tags,)], "body string"
    )
    assert_rows(
        df.select(text.strip_inline_tags(F.col("body"))), [("x < y" + unclosed_tags,)]
    )


def test_stemmed_reviews(spark, folder, either_join):
    stems = [
        "knive aren t sharp saw two box 3 4 no",
        "see http shop exampl org b 1 it s well made caf more",
        "",
        "",
        "",
        "",
    ]
    expected = [(i + 1, line.split()) for i, line in enumerate(stems)] + [
        (10, ["unseen"] * 150)
    ]
    assert_rows(reviews.review_stemmed_words(spark, folder), expected)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reviews.review_text_normalisation, reviews_sql.NORMALISED_TEXTS),
        (reviews.review_sentence_words, reviews_sql.SENTENCE_WORDS),
        (reviews.review_corpus_size, reviews_sql.CORPUS_SIZE),
        (reviews.review_top_trigrams, reviews_sql.TOP_TRIGRAMS),
        (reviews.review_tfidf_weights, reviews_sql.TFIDF_WEIGHTS),
        (reviews.review_padded_sequences, reviews_sql.PADDED_SEQUENCES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_sql_on_edge_case_reviews(spark, folder, report, sql):
    assert_matches_sql(report(spark, folder), folder, sql)


def test_padded_sequences_support_right_truncation(spark, folder, tmp_path):
    sequences = dict(
        collect_rows(
            reviews.review_padded_sequences(spark, folder, "end", str(tmp_path)),
            "review_id",
            "sequence",
        )
    )
    word_index = dict(collect_rows(spark.read.parquet(str(tmp_path / "word_index"))))
    # Both occur three times in the training split ("b" in two tags and a URL), so the tie is broken alphabetically.
    assert (word_index["b"], word_index["the"]) == (2, 3)
    assert (
        sequences[10] == (1,) * 150 + (3,) * 50 and sequences[3] == (3, 3) + (0,) * 198
    )


def test_ingest_distinguishes_null_from_empty_string(spark, export, tmp_path):
    ingested_df = reviews.run_review_ingest(spark, export, str(tmp_path / "table"))
    assert_rows(
        ingested_df.select("review_text", "sentiment"),
        [*zip(TEXTS, [0, 1] * 3), ("unrated", None)],
    )


def test_exploration_reports_frequencies_and_null_counts(
    spark, folder, export, tmp_path
):
    result_df = reviews.run_review_exploration(
        spark,
        export,
        read_table(spark, folder, "stop_words"),
        str(tmp_path),
        top_words=1,
    )
    expected_counts = [
        ("sentiment", 0, "all", 3, 1),
        ("sentiment", 1, "all", 3, 1),
        ("rating", 0, "3", 3, 1),
        ("rating", 1, "4", 3, 1),
    ]
    assert_rows(
        result_df, [*expected_counts, ("word", 0, "b", 2, 1), ("word", 1, "1", 1, 1)]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "null_counts")), [(7, 1, 1)])


def test_cosine_similarity_of_presence_vectors(spark):
    vectors = text.presence_vectors(
        F.lit(["pen", "red", "red", "new"]), F.lit(["pen", "old"])
    )
    result_df = (
        spark.range(1)
        .select(F.inline(F.array(vectors)))
        .withColumn("c", cosine(F.col("left"), F.col("right")))
    )
    assert_rows(
        result_df, [(["new", "old", "pen", "red"], [1, 0, 1, 1], [0, 1, 1, 0], 6**-0.5)]
    )


def test_approximate_trigram_counts_are_within_error_bounds(spark, tables):
    counts = collections.Counter(
        run_sql(tables, reviews_sql.TRIGRAMS)["trigram"].to_pylist()
    )
    total = counts.total()
    actual = collect_rows(reviews.review_frequent_trigrams_approximate(spark, tables))
    assert {
        trigram for trigram, count in counts.items() if count >= 0.0005 * total
    } <= {row[0] for row in actual}
    for trigram, estimate, actual_total in actual:
        assert actual_total == total and counts[trigram] >= 0.0004 * total
        assert abs(estimate - counts[trigram]) <= 0.0001 * total


def test_sparse_naive_bayes_matches_dense_formula(spark):
    rng = np.random.default_rng(12)
    labels = rng.integers(0, 2, 60)
    matrix = rng.poisson(0.4 + 0.5 * labels[:, None] * (np.arange(6) < 2)).astype(float)
    matrix[0] = 0
    scores = []
    for rows in (matrix[labels == 0], matrix[labels == 1]):
        variance = rows.var(axis=0) + 1e-9 * matrix.var(axis=0).max()
        scores.append(
            np.log(len(rows))
            - (np.log(variance) + (matrix - rows.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )
    documents_df = create_inline_dataframe(
        spark, enumerate(labels), "id int, label int"
    )
    entries = [
        (row, labels[row], term, matrix[row, term])
        for row, term in zip(*np.nonzero(matrix))
    ]
    entries = create_inline_dataframe(
        spark, entries, "id int, label int, term int, x double"
    )
    scored_df = GaussianBayes.fit(documents_df, entries, "label", "x").score(
        documents_df, entries, "id", "x"
    )
    assert_rows(
        scored_df.select("id", "probability"),
        list(enumerate(1 / (1 + np.exp(scores[0] - scores[1])))),
    )

    single_class_model = GaussianBayes.fit(
        documents_df.filter("label = 1"), entries.filter("label = 1"), "label", "x"
    )
    assert set(
        collect_rows(
            single_class_model.score(documents_df, entries, "id", "x"), "probability"
        )
    ) == {(1.0,)}
