import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import reports
from tallymill.llm.tables import read_corpus_table, resolve_tokenizer_path
from tallymill.llm.token_counts import MergeTable, count_tokens, make_token_counter
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_rows, get_query_plan, collect_rows

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    ";",
    ")",
    "th",
    "e",
    "ing",
    "a",
    "=",
    "7",
    "語",
    "\U0001f9ff",
    "<s>",
    "ы",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(reports.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def counter():
    return make_token_counter(
        MergeTable.from_model(resolve_tokenizer_path(reports.PIECE_MODEL))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_counts_match_sentencepiece(library, counter, texts):
    assert counter(pa.array(texts, pa.string()))[1].tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_are_exact_for_unbroken_runs_of_varying_length(library, counter):
    rng = random.Random(0)
    lengths = (*range(1, 70), 255, 256, 257, 30_000)
    texts = [
        fragment * length + "x"
        for fragment in (" ", "a", "=", "the")
        for length in lengths
    ]
    texts.append("".join(rng.choices("etaoin", k=50_000)))
    assert counter(pa.array(texts))[1].tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    table = MergeTable(
        {"a": -9, "b": -9, "c": -9, "bc": -1, "ab": -2, "aa": -3, "aab": -4, "éa": -5}
    )
    # Cases: a|bc, aab, aa|a|bc, a piece containing an out-of-vocabulary character, that character alone (2-byte fallback), an unknown character (3-byte fallback)
    assert table.count(
        pa.array(["abc", "aab", "aaabc", "éa", "é", "語"])
    ).to_pylist() == [2, 1, 3, 1, 2, 3]


def test_counts_tokens_for_edge_case_rows(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "word"),
        (99, "long text " * 600_000),
    ]
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, rows)),
        resolve_tokenizer_path(reports.PIECE_MODEL),
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows[:-1]
    ]
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [*expected, (99, 6_000_000, 1_200_001)],
    )
    assert count_tokens(
        make_documents(spark, []), resolve_tokenizer_path(reports.PIECE_MODEL)
    ).isEmpty()


def test_report_matches_sentencepiece_without_shuffle(spark, any_tables, library):
    result_df = reports.document_token_counts(spark, any_tables)
    texts = collect_rows(
        read_corpus_table(spark, any_tables, "documents").fillna(""), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows(result_df, [(*row, row[2] > 4096) for row in counts])
    assert "Exchange" not in get_query_plan(result_df)
