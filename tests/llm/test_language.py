import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallymill.llm import language, reports
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import assert_rows, collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu",
    "lo": "lo le ra re mo me",
    "жы": "жы ша щу цэ чо",
}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, generate_text(lang, 60, seed), lang)
        for lang in ("ka", "lo")
        for seed in range(1, 40)
    ]
    return language.fit_dictionaries(
        make_documents(
            spark, [*rows, (50, "123", "digits"), (51, None, "none"), (52, "abc")]
        )
    )


def test_fit_uses_only_labelled_texts_with_letters(dictionaries):
    assert sorted(dictionaries) == ["ka", "lo"]


def test_dictionaries_are_bounded_and_deterministic(spark):
    docs = make_documents(
        spark,
        [
            (seed, generate_text("ka", 200, seed), f"lang{seed % 3}")
            for seed in range(30)
        ],
    )
    fitted = language.fit_dictionaries(docs, sample_docs=4, excerpt_chars=50)
    assert set(map(len, fitted.values())) == {4 * 51 - 1}
    assert (
        language.fit_dictionaries(docs.repartition(7), sample_docs=4, excerpt_chars=50)
        == fitted
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_dictionaries(docs, max_languages=2)


def test_predicts_from_full_text_and_rejects_low_confidence(spark, dictionaries):
    cases = [
        (generate_text("ka", 50), "ka", False),
        (generate_text("lo", 3), "lo", False),
        (generate_text("lo", 50).upper(), "lo", False),
        (generate_text("ka", 2000) + generate_text("lo", 200_000), "lo", False),
        (generate_text("жы", 50), "ka", True),
        *((text, "und", True) for text in (None, "", " \n", "12345 ?! 🙂")),
    ]
    docs = with_clashing_columns(make_documents(spark, [text for text, *_ in cases]))
    predictions = language.identify_languages(docs, dictionaries)
    assert_rows(predictions.select("text", "lang_pred", "rejected"), cases)
    for score, rejected in collect_rows(predictions, "score", "rejected"):
        assert score == 0 if rejected else language.MIN_MARGIN <= score <= 1


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    docs = make_documents(spark, [generate_text("ka", 50), generate_text("жы", 50)])
    predictions = language.identify_languages(docs, {"ka": dictionaries["ka"]})
    assert_rows(
        predictions.select("doc_id", "lang_pred", "rejected"),
        [(0, "ka", False), (1, "ka", True)],
    )
    assert language.fit_dictionaries(make_documents(spark, [])) == {}
    assert_rows(
        language.identify_languages(docs, {}, keep=[]), [("und", 0.0, True)] * 2
    )


def test_drop_unidentified_preserves_identified_rows(spark, dictionaries):
    ka_text = generate_text("ka", 20)
    docs = with_clashing_columns(
        make_documents(
            spark, [(None, ka_text), (1, ka_text, "lo"), (1, ka_text, "lo"), (2, None)]
        )
    )
    identified_docs = language.drop_unidentified(docs, dictionaries)
    assert identified_docs.columns == docs.columns
    assert_rows(identified_docs, collect_rows(docs.filter("text IS NOT NULL")))
    assert language.drop_unidentified(make_documents(spark, []), dictionaries).isEmpty()


def test_report_is_accurate_on_held_out_documents(spark, any_tables):
    docs = read_corpus_table(spark, any_tables, "documents")
    rows = reports.predicted_languages(spark, any_tables).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.lang and row.text]
    assert (
        sum(row.lang == row.lang_pred for row in eval_rows)
        >= 0.96 * len(eval_rows)
        > 100
    )
    assert sum(row.rejected for row in eval_rows) <= 0.02 * len(eval_rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, tables, tmp_path):
    predictions = reports.predicted_languages(spark, tables)
    docs = read_corpus_table(spark, tables, "documents").join(
        predictions.select("doc_id", "held_out"), "doc_id"
    )
    relabelled = docs.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        reports.predicted_languages(spark, str(tmp_path)), collect_rows(predictions)
    )
