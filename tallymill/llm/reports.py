"""Reports that run each corpus operator on a full table. Each takes a SparkSession and the tables directory."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    chat,
    curriculum,
    jaccard,
    language,
    ragged,
    sharding,
    token_store,
)
from tallymill.llm.decontamination import find_overlap
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.neighbours import find_nearest_neighbours
from tallymill.llm.shingles import Similarity
from tallymill.llm.tables import read_corpus_table, resolve_tokenizer_path
from tallymill.llm.token_counts import count_tokens
from tallymill.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def benchmark_overlap(spark: SparkSession, tables: str, window: int = 10) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return find_overlap(docs, benchmark, window, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession, tables: str, limit: int = 4096, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    docs = read_corpus_table(spark, tables, "documents")
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizers), keep=["doc_id"]
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def document_shards(
    spark: SparkSession, tables: str, shards: int = 8, output: str | None = None
) -> DataFrame:
    """Write the documents to shards balanced by byte size, then read back each document's location."""
    docs = read_corpus_table(spark, tables, "documents")
    output = output or new_scratch_path(spark, "shards")
    slot_map = sharding.plan_shards(docs, shards)
    slot_map.save(spark, f"{output}/slot_maps")
    schema = sharding.write_shards(docs, slot_map, f"{output}/shards")
    return sharding.read_shards(spark, f"{output}/shards", schema).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def stored_token_ids(
    spark: SparkSession,
    tables: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as ORC, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, tables, "documents")
    output = output or new_scratch_path(spark, "token-store")
    token_store.write_token_store(
        docs, output, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )
    return token_store_checksums(spark, output)


def token_store_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store, replacing ``ids`` with ``ids_crc32``, computed over little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype("<u4")) for ids in ragged.sequences(batch["ids"])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_store.read_token_store(spark, path).mapInArrow(
        compute_checksums, schema
    )


def nearest_embeddings(
    spark: SparkSession, tables: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the nearest neighbours, among all embeddings, of each one whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def curriculum_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words the curriculum draws from each document, ordered by first appearance."""
    docs = read_corpus_table(spark, tables, "documents")
    plan_df = curriculum.plan_curriculum(
        docs, curriculum.build_cyclic_schedules(docs), keep=["doc_id"]
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, then digest their turns and loss text using only those examples."""
    examples_df = chat.expand_replies(conversations, keep_unanswered=True)
    turns = F.when(F.col("is_whole"), chat.parse_turns(F.col("text")))
    parsed_df = examples_df.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("loss_start", chat.extract_trained_text().alias("text")).alias(
            "trained"
        ),
        F.length("text").alias("chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digests_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(_sha256(F.array_join(serialized_turns, ""))).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_cols = F.length("loss").cast("bigint").alias("loss_chars"), _sha256(
        F.col("loss")
    ).alias("loss_sha256")
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's licenses, their strictest terms, and any differences from the standard license text."""
    return scan_licenses(read_corpus_table(spark, tables, "documents"), keep=["doc_id"])


def predicted_languages(spark: SparkSession, tables: str, folds: int = 5) -> DataFrame:
    """Predict each document's language using dictionaries fitted with one fold held out."""
    docs = read_corpus_table(spark, tables, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    dictionaries = language.fit_dictionaries(docs.filter(~is_held_out))
    predictions_df = language.identify_languages(docs, dictionaries, keep=["doc_id"])
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_components(
    spark: SparkSession, tables: str, words: int = 4, percent: int = 85
) -> DataFrame:
    """Report each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return jaccard.near_duplicate_components(
        read_corpus_table(spark, tables, "documents"), Similarity(words, percent)
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
