import math

import numpy as np
import pytest

from tallymill.llm import neighbours, reports
from tallymill.llm.cross_polytope import HashTables, hadamard_transform
from tallymill.llm.neighbours import SearchSettings, find_nearest_neighbours
from tallymill.llm.tables import read_corpus_table
from tallymill.sources.inline import create_inline_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, collect_rows


def make_vectors(spark, rows):
    return create_inline_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def recall(result_df, rows, query_ids, k=5):
    """Return recall@k after asserting that all scores are exact and correctly ranked."""
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    ids = np.array(list(unit_vectors))
    matrix = np.array(list(unit_vectors.values()))
    hits = 0
    matches_by_query = {}
    for query_id, *row in sorted(collect_rows(result_df)):
        matches_by_query.setdefault(query_id, []).append(row)
    assert sorted(matches_by_query) == sorted(query_ids)
    for query_id, matches in matches_by_query.items():
        ranks, neighbour_ids, scores = zip(*matches)
        assert (
            ranks == tuple(range(1, k + 1))
            and len(set(neighbour_ids) - {query_id}) == k
        )
        assert matches == sorted(matches, key=lambda row: (-row[2], row[1]))
        assert scores == pytest.approx(
            [unit_vectors[query_id] @ unit_vectors[vec_id] for vec_id in neighbour_ids],
            abs=1e-12,
        )
        true_kth_score = np.sort((matrix @ unit_vectors[query_id])[ids != query_id])[-k]
        hits += sum(score >= true_kth_score - 1e-12 for score in scores)
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("bits", [1, 5, 7])
def test_probes_start_at_query_bucket_and_visit_each_bucket_once(bits):
    hash_tables = HashTables.drawn(10, 3, bits, seed=0)
    vectors = np.random.default_rng(0).normal(size=(4, 10))
    all_probes = hash_tables.probe(vectors, hash_tables.buckets)
    assert hash_tables.buckets == 2**bits
    assert (np.sort(all_probes.reshape(4, -1)) == np.arange(3 * 2**bits)).all()
    assert all(
        (hash_tables.probe(vectors, count) == all_probes[:, :, :count]).all()
        for count in (1, 2)
    )


def test_recall_holds_for_out_of_sample_queries(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 24)).tolist()))
    df = make_vectors(spark, rows)
    settings = SearchSettings(bucket_rows=32, sample_queries=60)
    result_df = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, settings)
    assert recall(result_df, rows, range(0, 4000, 10)) >= 0.9


def test_exact_and_near_duplicate_clusters_are_searched_in_tiles(spark, either_join):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    clusters = [np.tile(-centre, (200, 1)), centre + 0.01 * rng.normal(size=(200, 16))]
    rows = list(enumerate(np.vstack([*clusters, rng.normal(size=(200, 16))]).tolist()))
    df = make_vectors(spark, rows)
    result_df = find_nearest_neighbours(
        df,
        df.filter("vec_id % 2 = 0"),
        5,
        SearchSettings(4, bucket_rows=32, tile_rows=64),
    )
    assert recall(result_df, rows, range(0, 600, 2)) >= 0.9
    assert_rows(
        result_df.filter("query_id = 2").select("rank", "vec_id"),
        list(enumerate([0, 1, 3, 4, 5], 1)),
    )
    assert_rows(
        result_df.filter("query_id = 150").select("rank", "vec_id"),
        list(enumerate(range(5), 1)),
    )


def test_small_query_set_shuffles_only_probed_buckets(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shuffled_counts = []
    original_apply = neighbours.apply_to_cogroups
    centres = np.repeat(rng.normal(size=(200, 32)), 10, axis=0)
    rows = list(enumerate((centres + 0.01 * rng.normal(size=centres.shape)).tolist()))

    def count_and_apply(queries, entries, *args):
        shuffled_counts.append(entries.count())
        return original_apply(queries, entries, *args)

    monkeypatch.setattr(neighbours, "apply_to_cogroups", count_and_apply)
    df = make_vectors(spark, rows)
    settings = SearchSettings(bucket_rows=16)
    assert (
        recall(
            find_nearest_neighbours(df, df.filter("vec_id IN (0, 500)"), 5, settings),
            rows,
            [0, 500],
        )
        == 1
    )
    assert 0 < sum(shuffled_counts) < 0.1 * settings.tables * len(rows)


def test_outlier_query_probes_until_k_neighbours_are_found(spark):
    cluster = 1 + 0.001 * np.random.default_rng(3).normal(size=(40, 8))
    df = make_vectors(spark, [*enumerate(cluster.tolist()), (99, [-1.0] * 8)])
    result_df = find_nearest_neighbours(
        df, df, 3, SearchSettings(tables=1, bucket_rows=8, recall=0.5)
    )
    assert_rows(
        result_df.groupBy("query_id").count(),
        [(query_id, 3) for query_id in (*range(40), 99)],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(0, [1e300, 0.0])] * 2 + [
        (1, [3e-300, 4e-300]),
        (2, [-2.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(
        make_vectors(spark, rows + list(enumerate(invalid_vectors, 10)))
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2, 3)"))
    assert_rows(result_df, [(0, 1, 1, 0.6), (0, 2, 2, -1.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        make_vectors(spark, rows), make_vectors(spark, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_report_meets_recall_target(spark, any_tables):
    rows = collect_rows(
        read_corpus_table(spark, any_tables, "embeddings"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector and None not in vector and any(vector)
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert recall(reports.nearest_embeddings(spark, any_tables), rows, query_ids) >= 0.9
