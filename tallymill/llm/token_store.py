"""ORC storage for token ids, optimised for parallel scans and point lookups by document.

A store is a directory of ORC tables. ``tokens`` has one row per document, sorted by ascending ``doc_id`` across all
files. ORC compresses the ids with integer run-length encoding. Each stripe can be read by a separate task and has a
row index with Bloom filters on ``doc_id``, so predicates on that column skip files, stripes and row groups. ``parts``
records each file's offset in the global token stream, and the optional ``order`` lists documents in training order.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallymill.llm import ragged
from tallymill.llm.texts import TextBatchFn, map_texts
from tallymill.llm.token_ids import make_text_encoder
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.operators.ordering import with_rank, with_running_total

STRIPE_BYTES = 16 << 20
# Document rows are large, so use ORC's minimum row index stride.
INDEX_STRIDE = 1000

_ENCODED_SCHEMA = "part int, start_in_part bigint, n_tokens bigint, ids array<int>"
_PARTS_SCHEMA = (
    "part int, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each full ``text`` using a ``tokenizers`` JSON file, append ``end_id``, and write a new token store.

    Null and empty texts are stored as just ``end_id``. Duplicate rows are preserved, rows with the same ``doc_id``
    are sorted by text, and null ids sort first. Other columns are dropped. Texts are shuffled once, before encoding.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.create.index": "true",
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded_df = map_texts(
        sorted_df,
        lambda: _part_encoder(definition, end_id),
        _ENCODED_SCHEMA,
        keep=["doc_id"],
    )
    encoded_df.write.options(**orc_options).orc(f"{folder}/tokens")

    id_range = F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias(
        "last_doc_id"
    )
    parts = (
        _tokens(docs.sparkSession, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"), *id_range)
    )
    totals = with_running_total(parts, [], ["part"], F.col("n_tokens"), "stop")
    totals.withColumn("start", F.col("stop") - F.col("n_tokens")).drop("stop").coalesce(
        1
    ).write.orc(f"{folder}/parts")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``."""
    parts = (
        spark.read.schema(_PARTS_SCHEMA).orc(f"{folder}/parts").select("part", "start")
    )
    joined = lookup_join(_tokens(spark, folder), Lookup.measured(parts), "part")
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def write_training_order(docs: DataFrame, folder: str) -> None:
    """Write each ``doc_id`` with its 1-based ``step`` in ``docs``, which must be a sorted table read from files.

    A data loader iterates over the steps and looks up token ids by ``doc_id``, so one store supports many curricula.
    """
    position_columns = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    positions = docs.select("doc_id", *position_columns).toDF(
        "doc_id", "file", "block", "row"
    )
    with_rank(positions, ["file", "block", "row"], rank="step").select(
        "step", "doc_id"
    ).write.orc(f"{folder}/order")


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"doc_id bigint, {_ENCODED_SCHEMA}").orc(
        f"{folder}/tokens"
    )


def _part_encoder(definition: str, end_id: int) -> TextBatchFn:
    """Build an encoder that tracks the token offset across the slices of a task attempt. Each task writes one file."""
    encode, attempt_id, next_offset = make_text_encoder(definition, end_id), None, 0

    def encode_slice(
        texts: pa.StringArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        nonlocal attempt_id, next_offset
        task_context = TaskContext.get()
        if attempt_id != task_context.taskAttemptId():
            attempt_id, next_offset = task_context.taskAttemptId(), 0
        ids = encode(texts)
        offsets = next_offset + ragged.offsets_of(ids.value_lengths().to_numpy())
        next_offset = offsets[-1]
        return (
            np.full(len(texts), task_context.partitionId()),
            offsets[:-1],
            np.diff(offsets),
            ids,
        )

    return encode_slice
