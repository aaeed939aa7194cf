import random

import pytest

import corpus_pipeline
from tallymill.sources.inline import create_inline_dataframe
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import assert_rows, collect_rows

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu pa pi".split(),
    "lo": "lo le ra re mo me no ne".split(),
}


def write_tables(spark, folder, docs, benchmark_rows):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_inline_dataframe(
        spark, benchmark_rows, "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (
            doc_id,
            " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(100)),
            lang,
            "abc"[doc_id % 3],
        )
        for doc_id, lang in enumerate(["ka", "lo"] * 30)
    ]
    benchmark_text = " ".join(
        "".join(rng.choices(SYLLABLES["ka"], k=4)) for _ in range(12)
    )
    dirty_rows = [
        (100, "12345", "ka", "a"),
        (101, None, None, None),
        (102, clean_rows[0][1], "ka", "a"),
        (103, clean_rows[1][1] + " lolo", "lo", None),
        (104, f"kaka {benchmark_text}", None, "b"),
        clean_rows[5],
    ]
    docs = with_clashing_columns(make_documents(spark, clean_rows + dirty_rows))
    write_tables(spark, tmp_path, docs, [(1, benchmark_text)])

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == docs.columns for stage_df in stage_dfs)
    for stage_df, extra_ids in zip(stage_dfs, [[102, 103, 104, 5], [104], []]):
        assert_rows(stage_df.select("doc_id"), list(zip([*range(60), *extra_ids])))
    assert_rows(
        stage_dfs[3].groupBy("source").count(), [("a", 10), ("b", 20), ("c", 30)]
    )
    assert_rows(result_df.select("doc_id"), collect_rows(stage_dfs[3], "doc_id"))
    order_df = spark.read.orc(f"{tmp_path}/out/token_store/order").orderBy("step")
    assert collect_rows(order_df, "doc_id") == collect_rows(stage_dfs[3], "doc_id")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_returns_empty_result_without_valid_documents(spark, tmp_path, texts):
    write_tables(spark, tmp_path, make_documents(spark, texts), [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
