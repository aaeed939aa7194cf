"""Test that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tallymill.llm import curriculum, jaccard, reports, token_store
from tallymill.llm.neighbours import find_nearest_neighbours
from tallymill.llm.tables import read_corpus_table
from tests.support import (
    assert_rows,
    fail_first_attempt,
    collect_rows,
    get_sample_folder,
)

STEPS = {
    "near copies": ("documents", jaccard.near_duplicate_components),
    "mix": (
        "documents",
        lambda docs: curriculum.plan_curriculum(
            docs, curriculum.build_cyclic_schedules(docs)
        ),
    ),
    "neighbours": (
        "embeddings",
        lambda vectors: find_nearest_neighbours(vectors, vectors),
    ),
}


@pytest.mark.parametrize("name", STEPS)
def test_operator_output_is_unchanged_by_task_retries(spark, no_broadcast, name):
    table_name, transform = STEPS[name]
    df = read_corpus_table(spark, get_sample_folder("sf0.001"), table_name)
    assert_rows(transform(fail_first_attempt(df)), collect_rows(transform(df)))


def test_token_store_resets_counts_on_task_retry(spark, monkeypatch):
    folder = get_sample_folder("sf0.001")
    original_part_encoder = token_store._part_encoder
    expected = collect_rows(reports.stored_token_ids(spark, folder))

    def make_failing_encoder(*args):
        encode = original_part_encoder(*args)

        def encode_then_fail(texts):
            encoded = encode(texts)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return encoded

        return encode_then_fail

    monkeypatch.setattr(token_store, "_part_encoder", make_failing_encoder)
    assert_rows(reports.stored_token_ids(spark, folder), expected)
