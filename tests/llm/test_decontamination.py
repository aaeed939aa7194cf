import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import reports, reports_sql
from tallymill.llm.decontamination import drop_contaminated, find_overlap
from tallymill.llm.wu_manber import WindowSearch
from tallymill.sources.inline import create_inline_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_query_plan, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size):
    """Return the word count, the positions of matched words and the ids of the matching benchmark items."""
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        length = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def spans_to_positions(spans):
    assert all(stop < start for (_, stop), (start, _) in zip(spans, spans[1:]))
    return [position for start, stop in spans for position in range(start, stop)]


short_text_strategy = st.lists(
    st.sampled_from(["a", "B", "b,", "é", "-"]), max_size=25
).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(short_text_strategy, max_size=4),
    st.lists(short_text_strategy, min_size=1, max_size=4),
    st.integers(1, 11),
)
def test_search_matches_brute_force(items, texts, window):
    ids = [str(index) for index in range(len(items))]
    actual = zip(*WindowSearch(ids, items, window)(pa.array(texts)))
    for text, (n_words, spans, item_ids) in zip(texts, actual):
        assert (n_words, spans_to_positions(spans), item_ids) == brute_force_overlap(
            text, list(zip(ids, items)), window
        )


def test_search_finds_match_at_any_offset():
    item = " ".join(f"i{index}" for index in range(10))
    texts = [f"{'x ' * offset}{item} y" for offset in range(600)]
    _, spans, _ = WindowSearch(["1"], [item], 10)(pa.array(texts))
    assert spans == [[(offset, offset + 10)] for offset in range(600)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_edge_case_rows_match_brute_force_regardless_of_benchmark_chunk_size(
    spark, part_bytes
):
    rng = random.Random(1)
    passages = [generate_words(rng, 30) for _ in range(4)]
    items = [(index + 9, " ".join(words)) for index, words in enumerate(passages)]
    items += [
        items[0],
        (9, "Two spaces"),
        (None, "12345"),
        (20, None),
        (21, "?!"),
        (22, " ".join(passages[0][5:20])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(passages[0]).upper(),
        " ".join(passages[1][:9] + ["gap"] + passages[1][9:18]),
        " ".join(passages[3][-12:] + passages[0][:10] + ["gap"] + passages[2][3:14]),
        " ".join(generate_words(rng, 40_000) + passages[1][20:]),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (0, texts[-4]), (0, texts[-4])]
    actual = find_overlap(
        make_documents(spark, rows),
        create_inline_dataframe(spark, items, ITEMS_SCHEMA),
        part_bytes=part_bytes,
    ).collect()
    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.text)) for row in actual
    )
    for row in actual:
        assert (
            row.n_words,
            spans_to_positions(row.spans),
            row.item_ids,
        ) == brute_force_overlap(row.text, items, 10)
        assert row.n_hit == len(spans_to_positions(row.spans))


def test_drop_contaminated_preserves_clean_rows_without_a_shuffle(spark):
    docs = with_clashing_columns(
        make_documents(spark, ["a b c", "c b a", None, ""])
    ).checkpoint()
    clean_docs = drop_contaminated(
        docs, create_inline_dataframe(spark, [(1, "B, C")], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and "Exchange" not in get_query_plan(
        clean_docs
    )
    assert_rows(clean_docs, collect_rows(docs.filter("doc_id > 0")))


def test_overwrites_conflicting_columns(spark):
    docs = with_clashing_columns(make_documents(spark, ["a b"]))
    items = create_inline_dataframe(spark, [(1, "a"), (2, "b")], ITEMS_SCHEMA)
    actual = find_overlap(docs, items, part_bytes=1).select(
        "n_words", "n_hit", "item_ids", "size"
    )
    assert_rows(actual, [(2, 2, ["1", "2"], "size")])


def test_empty_tables(spark):
    empty_items = create_inline_dataframe(spark, [], ITEMS_SCHEMA)
    docs = make_documents(spark, ["a b"])
    assert_rows(find_overlap(docs, empty_items, keep=[]), [(2, [], [], 0)])
    assert find_overlap(
        make_documents(spark, []),
        create_inline_dataframe(spark, [(1, "a")], ITEMS_SCHEMA),
    ).isEmpty()


def test_report_matches_sql(spark, any_tables):
    actual = reports.benchmark_overlap(spark, any_tables)
    assert not actual.filter("contaminated").isEmpty()
    assert_matches_sql(actual, any_tables, reports_sql.BENCHMARK_OVERLAP)
