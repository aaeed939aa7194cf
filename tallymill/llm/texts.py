"""Vectorised work on whole texts inside tasks, in slices of bounded size."""

import ctypes
import pickle
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.arrays import with_positional_names
from tallymill.functions.numbers import quoted
from tallymill.llm import ragged
from tallymill.sources.inline import ddl_to_arrow_schema

# Takes texts without nulls, and returns the new columns as arrays or lists with one entry per text.
TextBatchFn = Callable[[pa.StringArray], Sequence]

# The arrays that a task derives from a slice take some twenty times its size.
SLICE_BYTES = 2 << 20
SPACE = ord(" ")


def passthrough_columns(
    frame: DataFrame, keep: Sequence[str] | None, added: Sequence[str]
) -> list[str]:
    """The input columns that an operator passes on: those in ``keep``, or all, unless it adds one of that name."""
    return [
        name
        for name in (frame.columns if keep is None else keep)
        if name.lower() not in added
    ]


def pack_columns(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns under names that no operator's results replace."""
    return docs.toDF(*_packed_names(docs))


def unpack_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows that derive from ``packed(docs)``, with just the columns of ``docs`` again."""
    return rows.select(*_packed_names(docs)).toDF(*docs.columns)


def map_texts(
    frame: DataFrame,
    prepare: Callable[[], TextBatchFn],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns of ``schema``, computed from each row's ``text``, without a shuffle.

    ``prepare`` is broadcast, so what it refers to must be of bounded size. It is called once in each Python worker,
    whose later tasks reuse the result. A null text counts as empty and broken UTF-8 as U+FFFD; a text longer than a
    slice is still handled whole. Of the input columns, ``kept_columns`` stay, unchanged.
    """
    added = StructType.fromDDL(schema)
    added_types = ddl_to_arrow_schema(schema).types
    kept = passthrough_columns(frame, keep, added.names)
    sent = [F.col(quoted(name)) for name in kept]
    if "text" in kept and ("text", "string") in frame.dtypes:
        text_place = kept.index("text")
    else:
        text_place = len(kept)
        sent.append(F.col("text").cast("string"))
    inputs = with_positional_names(frame.select(*sent))
    output = StructType([*inputs.schema.fields[: len(kept)], *added])
    shared = frame.sparkSession.sparkContext.broadcast(
        {"prepare": cloudpickle.dumps(prepare)}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = shared.value
        for batch in batches:
            if "work" not in worker:
                worker["work"] = pickle.loads(worker["prepare"])()
            for rows in _slice_batch(batch, text_place):
                results = worker["work"](_decode_utf8(rows[text_place]))
                columns = [
                    pa.array(values, kind)
                    for values, kind in zip(results, added_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[: len(kept)], *columns], output.names
                )
            _release_freed_memory()

    return inputs.mapInArrow(run, output).toDF(*kept, *added.names)


def word_alphabet(separator: bytes) -> bytes:
    """The table for ``split_words`` that lower-cases A-Z and blanks the bytes matching the pattern ``separator``."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


def split_words(
    texts: pa.StringArray, alphabet: bytes
) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts in a row, and the offsets of the texts among them."""
    data, bounds = ragged.text_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(alphabet), np.uint8)
    inside = folded != SPACE
    after_gap = np.concatenate([[True], ~inside])
    after_gap[bounds] = True
    begins = inside & after_gap[:-1]
    letters = folded[inside]
    words = ragged.byte_strings(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return words, np.searchsorted(np.flatnonzero(begins), bounds)


def _packed_names(docs: DataFrame) -> list[str]:
    return [
        "text" if name.lower() == "text" else f"carried_{place}"
        for place, name in enumerate(docs.columns)
    ]


def _slice_batch(batch: pa.RecordBatch, text_place: int) -> Iterator[pa.RecordBatch]:
    offsets = ragged.offsets_of(
        pc.binary_length(batch[text_place]).fill_null(0).to_numpy()
    )
    _, starts, counts = np.unique(
        offsets[:-1] // SLICE_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def _release_freed_memory() -> None:
    """Python workers are reused, and their allocators would otherwise hold on to the most that any task needed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _decode_utf8(texts: pa.Array) -> pa.StringArray:
    texts = texts.fill_null("").cast(pa.binary())
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])
