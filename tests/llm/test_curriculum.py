import collections
import re

import numpy as np
import pytest

from tallymill.llm import curriculum, reports
from tallymill.llm.tables import read_corpus_table
from tallymill.sources.inline import create_inline_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_rows, collect_rows, session_setting


def make_schedules(spark, rows):
    return create_inline_dataframe(spark, rows, "source string, weights array<double>")


def make_corpus(spark, **doc_counts):
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents(
        spark,
        [(doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def brute_force_targets(sizes, weights):
    targets, budget, active_weights = {}, sum(sizes.values()), dict(weights)
    while True:
        allocations = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del active_weights[source]


def test_cyclic_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(0, "", None, source) for source in ("b", None, "Z", "é", "", "b")]
    )
    actual = curriculum.build_cyclic_schedules(docs, [[1], [2], [3]])
    assert_rows(
        actual, [("", [1.0]), ("Z", [2.0]), ("b", [3.0]), ("é", [1.0]), (None, [2.0])]
    )


def test_redistributes_budget_until_no_source_exceeds_epoch_cap(spark):
    weights = make_schedules(
        spark, [("a", [1.0]), ("b", [1.0, 1.0]), ("c", [0.0, 2.0]), ("unused", [5.0])]
    )
    plan = curriculum.plan_curriculum(
        make_corpus(spark, a=2, b=12, c=80, unscheduled=6), weights
    )
    targets = (
        plan.groupBy("source", "target").agg({"size": "count"}).drop("count(size)")
    )
    assert_rows(
        targets, [("a", 60.0), ("b", 360.0), ("c", 580.0), ("unscheduled", 0.0)]
    )
    copies = (
        plan.selectExpr("source", "size(positions) AS copies")
        .groupBy("source")
        .sum("copies")
    )
    assert_rows(copies, [("a", 6), ("b", 36), ("c", 58), ("unscheduled", 0)])


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = curriculum.plan_curriculum(
        make_corpus(spark, a=1, b=3),
        make_schedules(spark, [("a", [1.0]), ("b", [1.0])]),
        budget=9,
    )
    assert_rows(plan.selectExpr("size(positions)"), [(3,)] * 4)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    knots = [0.0, 3.0, 3.0, 0.0, 0.0, 1.0]
    plan = curriculum.plan_curriculum(
        make_corpus(spark, a=100), make_schedules(spark, [("a", knots)]), budget=2
    )
    positions = np.sort(
        np.concatenate(
            [doc_positions for (doc_positions,) in collect_rows(plan, "positions")]
        )
    )
    grid = np.linspace(0, 1, 100_001)
    cum_weights = np.cumsum(np.interp(grid, np.linspace(0, 1, len(knots)), knots))
    assert np.interp(positions, grid, cum_weights / cum_weights[-1]) == pytest.approx(
        (np.arange(200) + 0.5) / 200, abs=1e-4
    )


def test_mix_follows_schedules_regardless_of_partitioning(spark):
    docs = make_corpus(spark, early=900, late=300)
    weights = make_schedules(spark, [("early", [1.0, 0.0]), ("late", [0.0, 1.0])])
    mixed_rows = collect_rows(
        curriculum.mix_by_curriculum(docs, weights), "doc_id", "source"
    )
    late_fractions = (
        np.array([source == "late" for _, source in mixed_rows])
        .reshape(4, 300)
        .mean(axis=1)
    )
    assert late_fractions == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01)
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            collect_rows(
                curriculum.mix_by_curriculum(docs.repartition(5), weights),
                "doc_id",
                "source",
            )
            == mixed_rows
        )


def test_single_schedule_samples_each_non_blank_edge_case_row_once(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "no id"),
        (None, "no id"),
        (7, "word"),
        (99, "long text " * 100_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    mixed = curriculum.mix_by_curriculum(docs, curriculum.build_cyclic_schedules(docs))
    assert mixed.columns == docs.columns
    assert_rows(mixed, collect_rows(docs.filter("doc_id IS NULL OR doc_id > 3")))
    plan = curriculum.plan_curriculum(
        docs, curriculum.build_cyclic_schedules(docs)
    ).filter("doc_id IN (0, 3, 99)")
    assert_rows(
        plan.selectExpr("size", "size(positions)"), [(0, 0), (0, 0), (200_000, 1)]
    )


def test_empty_or_blank_corpus_produces_empty_mix(spark):
    for docs in make_documents(spark, []), make_documents(spark, [None, ""]):
        assert curriculum.mix_by_curriculum(
            docs, curriculum.build_cyclic_schedules(docs)
        ).isEmpty()


@pytest.mark.parametrize(
    "faulty",
    [[("a", [-1.0])], [("a", [])], [("a", [None])], [("a", [1.0]), ("a", [1.0])]],
)
def test_rejects_invalid_schedules(spark, faulty):
    with pytest.raises(ValueError, match="needs one schedule"):
        curriculum.plan_curriculum(
            make_corpus(spark, a=1), make_schedules(spark, faulty)
        )


def test_report_meets_each_target_within_half_a_document(spark, any_tables):
    docs = collect_rows(
        read_corpus_table(spark, any_tables, "documents"), "doc_id", "text", "source"
    )
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in docs
    }
    ids_by_source = collections.defaultdict(list)
    for doc_id, _, source in docs:
        ids_by_source[source].append(doc_id)
    source_sizes = {
        source: sum(map(doc_sizes.get, ids)) for source, ids in ids_by_source.items()
    }
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    targets = brute_force_targets(
        source_sizes,
        {source: index % 3 + 1 for index, source in enumerate(sorted_sources)},
    )

    actual = reports.curriculum_mix(spark, any_tables).toArrow()
    expected = [
        (doc_id, doc_sizes[doc_id], source_sizes[source], float(targets[source]))
        for doc_id, _, source in docs
    ]
    assert_rows(
        collect_rows(actual, "doc_id", "size", "source_size", "target"), expected
    )
    sampled_sizes = dict(collect_rows(actual, "doc_id", "taken"))
    assert all(
        sampled_sizes[doc_id] in {doc_sizes[doc_id] * copies for copies in range(4)}
        for doc_id in doc_sizes
    )
    for source, ids in ids_by_source.items():
        assert (
            abs(sum(map(sampled_sizes.get, ids)) - targets[source])
            <= max(map(doc_sizes.get, ids)) / 2
        )
