import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import reports, token_ids, token_store
from tallymill.llm.tables import read_corpus_table, resolve_tokenizer_path
from tallymill.llm.token_ids import make_text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, get_query_plan, collect_rows, session_setting

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　as'1.é語",
    "\n\n",
    "ll",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[reports.BYTE_TOKENIZER, "word_bpe_49k.json"])
def library_and_encoder(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return Tokenizer.from_str(tokenizer_json), make_text_encoder(tokenizer_json, 7)


@pytest.fixture(scope="module")
def stream_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.BYTE_TOKENIZER))

    def build_token_stream(rows):
        ids_per_doc = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for _, text in rows
        ]
        offsets = itertools.accumulate(map(len, ids_per_doc), initial=0)
        return [
            (doc_id, offset, len(ids), ids)
            for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
        ]

    return build_token_stream


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_ids_match_reference_tokenizer(library_and_encoder, texts):
    tokenizer, encode = library_and_encoder
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, stream_of, either_join
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "b"),
        (50, "b"),
        (60, "long text " * 20_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows[::-1]))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        token_store.write_token_store(
            docs, str(tmp_path), resolve_tokenizer_path(reports.BYTE_TOKENIZER)
        )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 4
    assert_rows(token_store.read_token_store(spark, str(tmp_path)), stream_of(rows))


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_token_store(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(reports.BYTE_TOKENIZER),
    )
    assert reports.token_store_checksums(spark, str(tmp_path)).isEmpty()


def test_orc_files_have_stripes_run_length_encoding_indexes_and_bloom_filters(
    spark, tmp_path, stream_of
):
    rng = random.Random(0)
    rows = [(2 * i, " ".join(generate_words(rng, 10))) for i in range(12_000)]
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        tokenizer_path = resolve_tokenizer_path(reports.BYTE_TOKENIZER)
        token_store.write_token_store(
            make_documents(spark, rows),
            str(tmp_path),
            tokenizer_path,
            stripe_bytes=1 << 16,
        )
    (path,) = tmp_path.glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(path).nstripes > 2
    assert pyarrow.orc.read_table(path)["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]

    hadoop = spark._jvm.org.apache.hadoop
    orc = spark._jvm.org.apache.orc.OrcFile
    reader = orc.createReader(
        hadoop.fs.Path(str(path)), orc.readerOptions(hadoop.conf.Configuration())
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert (
        "kind: ROW_INDEX column: 1 " in footer
        and "kind: BLOOM_FILTER_UTF8 column: 1 " in footer
    )
    assert footer.count("kind: DIRECT_V2") == 6

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(1 << 16)):
        stored_df = token_store.read_token_store(spark, str(tmp_path))
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert_rows(stored_df, stream_of(rows))
    assert "EqualTo(doc_id,500)" in get_query_plan(stored_df.filter("doc_id = 500"))


def test_training_order_matches_file_order(spark, tmp_path):
    doc_ids = [i * 37 % 101 for i in range(300)]
    docs = make_documents(
        spark, [(doc_id, f"{step:03}" * step) for step, doc_id in enumerate(doc_ids)]
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        docs.orderBy("text").write.parquet(f"{tmp_path}/docs")
    token_store.write_training_order(
        spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)
    )
    assert_rows(spark.read.orc(f"{tmp_path}/order"), list(enumerate(doc_ids, 1)))


def test_report_matches_reference_tokenizer(spark, any_tables, stream_of):
    stream = stream_of(
        sorted(
            collect_rows(
                read_corpus_table(spark, any_tables, "documents"), "doc_id", "text"
            )
        )
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in stream
    ]
    assert_rows(reports.stored_token_ids(spark, any_tables), expected)


def test_uncached_words_are_batched_into_few_tokenizer_inputs(monkeypatch):
    tokenizer_json = Path(resolve_tokenizer_path(reports.BYTE_TOKENIZER)).read_text()
    original_encode = token_ids._encoded
    tokenizer_inputs = []
    monkeypatch.setattr(
        token_ids,
        "_encoded",
        lambda tokenizer, texts: tokenizer_inputs.extend(texts)
        or original_encode(tokenizer, texts),
    )
    text = " ".join(map("".join, itertools.product("abcdeé", repeat=4)))
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert make_text_encoder(tokenizer_json, 0)(pa.array([text])).to_pylist() == [
        [*expected, 0]
    ]
    assert len(tokenizer_inputs) < 30
