import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.pretokens import PretokenCache
from tallymill.llm.texts import SLICE_BYTES, map_texts, split_words, word_alphabet
from tests.llm.support import make_documents
from tests.support import assert_rows


@given(st.lists(st.text("aB \né\x00", max_size=8), max_size=6))
def test_split_words_matches_regex(texts):
    words, offsets = split_words(
        pa.array(["cut off", *texts], pa.string())[1:], word_alphabet(rb"[ \n]")
    )
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]


def test_cache_computes_repeated_pretokens_once_and_evicts_when_full():
    for capacity, expected_misses in (1 << 20, ["a", "bb", "ccc"]), (
        0,
        ["a", "bb", "ccc", "bb"],
    ):
        misses = []
        cache = PretokenCache(
            lambda uncached, misses=misses: misses.extend(uncached.to_pylist())
            or pc.utf8_length(uncached),
            pa.int32(),
            capacity,
        )
        for batch in [b"a", b"bb", b"a"], [b"ccc", b"a"], [b"bb"], []:
            assert cache(pa.array(batch, pa.binary())).to_pylist() == list(
                map(len, batch)
            )
        assert misses == expected_misses


def test_map_texts_passes_bounded_slices_of_whole_texts(spark):
    sizes = [SLICE_BYTES // 2] * 4 + [2 * SLICE_BYTES, 0, 1]
    docs = make_documents(
        spark, ["x" * size for size in sizes], partitions=1
    ).sortWithinPartitions("doc_id")

    def measure_slice(texts):
        return pc.binary_length(texts), [len(texts)] * len(texts)

    result_df = map_texts(
        docs, lambda: measure_slice, "size int, together int", ["doc_id"]
    )
    assert_rows(result_df, list(zip(range(7), sizes, [2, 2, 2, 2, 1, 2, 2])))


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert_rows(
        map_texts(docs, lambda: lambda texts: [texts], "read string", []), [("a�b",)]
    )
