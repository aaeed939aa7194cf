import collections
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import jaccard, prefilter, reports, reports_sql
from tallymill.llm.components import connected_components
from tallymill.llm.shingles import Group, Similarity
from tallymill.llm.token_groups import TokenGroupMatrix
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import get_scratch_root
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
        if words
    )


def brute_force_edges(shingle_sets, similarity):
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            yield left_id, right_id, len(left & right) / len(left | right)


def brute_force_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst, *_ in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def generate_near_duplicate_texts(seed):
    """Generate texts by making small edits to earlier ones, so that many pairs lie near any similarity threshold."""
    rng = random.Random(seed)
    footer = generate_words(rng, 12)
    texts = [
        generate_words(rng, length) + footer * (length % 2)
        for length in (2, 5, 8, 21, 40, 60, 61, 90, 150)
    ]
    while len(texts) < 350:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(3)] = generate_words(
            rng, rng.randrange(4)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "rule, group_sets",
    [
        (Similarity(4, 85), 128),
        (Similarity(5, 80), 3),
        (Similarity(1, 40), 1),
        (Similarity(2, 100), 8),
    ],
)
def test_components_match_brute_force(spark, rule, group_sets):
    texts = [
        *generate_near_duplicate_texts(rule.percent),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    shingle_sets = {
        doc_id: shingles(text, rule.words) for doc_id, text in enumerate(texts)
    }
    roots = brute_force_components(
        shingle_sets, list(brute_force_edges(shingle_sets, rule))
    )
    actual = jaccard.near_duplicate_components(
        make_documents(spark, texts), rule, group_sets
    )
    assert_rows(
        actual,
        [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()],
    )


@pytest.mark.parametrize("group_sets", [2, 128])
def test_similarity_join_finds_all_similar_pairs(spark, no_broadcast, group_sets):
    texts = generate_near_duplicate_texts(group_sets)
    similarity = Similarity(3, 70)
    set_ids = {}
    expected_members = [
        (doc_id, set_ids.setdefault(shingles(text, 3), doc_id))
        for doc_id, text in enumerate(texts)
        if text
    ]
    edges, members = jaccard.find_similar_pairs(
        make_documents(spark, texts), similarity, group_sets
    )
    assert_rows(members, expected_members)
    assert_rows(
        edges,
        list(
            brute_force_edges(
                {set_id: tokens for tokens, set_id in set_ids.items()}, similarity
            )
        ),
    )


def test_counts_edges_for_every_document(spark, no_broadcast):
    texts = [*generate_near_duplicate_texts(7), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    similarity = Similarity(3, 70)
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in enumerate(texts)
    }
    edges = list(brute_force_edges(shingle_sets, similarity))
    roots = brute_force_components(shingle_sets, edges)
    degrees = collections.Counter(node for edge in edges for node in edge[:2])
    expected = [
        (doc_id, roots[doc_id], degrees[doc_id]) for doc_id in [*shingle_sets, 0]
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, (0, texts[0]), (None, texts[0])])
    )
    assert_rows(
        jaccard.count_links(docs, similarity, group_sets=8),
        [*expected, (None, None, 0)],
    )
    assert jaccard.count_links(make_documents(spark, [])).isEmpty()


def test_large_cluster_is_connected_without_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(0), []
    base = generate_words(rng, 120)
    texts = [
        " ".join([*base[: doc_id % 120], f"own{doc_id}", *base[doc_id % 120 + 1 :]])
        for doc_id in range(3000)
    ]
    original_linked_roots = TokenGroupMatrix.linked_roots

    def spy_linked_roots(matrix, pairs):
        pair_counts.append(pairs.count())
        return original_linked_roots(matrix, pairs)

    monkeypatch.setattr(TokenGroupMatrix, "linked_roots", spy_linked_roots)
    actual = jaccard.near_duplicate_components(
        make_documents(spark, texts), Similarity(4, 85), group_sets=16
    )
    assert_rows(actual.groupBy("component_id").count(), [(0, 3000)])
    assert sum(pair_counts) < 1000


def test_group_is_pruned_when_overlap_with_its_union_is_below_threshold(monkeypatch):
    def make_group(*token_sets):
        return Group.of(
            np.arange(len(token_sets)), [np.array(tokens) for tokens in token_sets]
        )

    similarity = Similarity(1, 85)
    query = make_group(range(17))
    assert [
        array.tolist()
        for array in query.links_to(make_group(range(21), range(20)), similarity)
    ] == [[0], [1], [17]]
    monkeypatch.setattr("tallymill.llm.shingles._common_rows", None)
    assert not len(
        query.links_to(make_group(range(3, 20), range(4, 21)), similarity)[0]
    )


def test_handles_edge_case_ids_and_long_texts(spark):
    words = generate_words(random.Random(1), 200_000)
    rows = [
        (-5, "a b"),
        (3, "A  B"),
        (3, "A  B"),
        (None, "a b"),
        (8, " ".join(words)),
        (7, " ".join(words[900:])),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (9, None), (9, None), (10, None)])
    )
    actual = jaccard.near_duplicate_components(docs).select("doc_id", "component_id")
    assert_rows(
        actual,
        [
            (-5, -5),
            (3, -5),
            (3, -5),
            (None, None),
            (8, 7),
            (7, 7),
            (9, 9),
            (9, 9),
            (10, 10),
        ],
    )
    deduplicated_docs = jaccard.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert_rows(
        deduplicated_docs.select("doc_id", "id"),
        [(doc_id, "id") for doc_id in (-5, None, 7, 9, 10)],
    )


def test_empty_input_returns_no_rows_and_cleans_up_staging_tables(spark):
    assert jaccard.drop_near_duplicates(make_documents(spark, [])).isEmpty()
    assert not [
        name
        for name in os.listdir(get_scratch_root(spark))
        if name.startswith("near-duplicates")
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((1000, node) for node in nodes[200:]),
        (2000, 2000),
    ]
    roots = brute_force_components(itertools.chain(*edges), edges)
    actual = connected_components(
        create_inline_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1000, 230)])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", words)
    candidates = {
        key
        for (key,) in collect_rows(
            prefilter.prefilter_by_keys(
                spark.range(10_000), "id", spark.range(0, 10_000, 61)
            )
        )
    }
    assert candidates >= set(range(0, 10_000, 61)) and len(candidates) <= most


def test_report_matches_sql(spark, any_tables):
    actual = reports.document_components(spark, any_tables)
    assert collect_rows(actual.agg(F.countDistinct("component_id") < F.count("*"))) == [
        (True,)
    ]
    assert_matches_sql(actual, any_tables, reports_sql.DOCUMENT_COMPONENTS)
