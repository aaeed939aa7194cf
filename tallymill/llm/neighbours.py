"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH with exact reranking."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.arrays import matrix_to_list_array
from tallymill.llm.cross_polytope import HashTables
from tallymill.llm.prefilter import prefilter_by_keys
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.operators.ordering import top_per_group
from tallymill.operators.parallel import apply_to_cogroups
from tallymill.sources.inline import ddl_to_arrow_schema, create_inline_dataframe
from tallymill.sources.scratch import durable

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Maximum number of elements in a single intermediate array within a task.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an LSH index of ``tables`` hash tables with about ``bucket_rows`` vectors per bucket.

    The number of probes per table is tuned to reach the target ``recall``, measured against an exact search for up to
    ``sample_queries`` queries. A task compares at most about ``tile_rows`` queries with ``tile_rows`` vectors at a
    time.
    """

    tables: int = 10
    bucket_rows: int = 256
    recall: float = 0.96
    sample_queries: int = 256
    tile_rows: int = 1024
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``, ranked by descending cosine and then ``vec_id``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity as ``score``. A query never matches its own id, and keeps probing until
    it has ``k`` neighbours or has seen every vector. Rows with a null id are dropped, as are embeddings that are null,
    empty, all zero or contain a null or non-finite value. Shorter embeddings are zero-padded. Each id must identify
    one vector; duplicate rows count once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors only the first k can be returned, plus one more in case the query is one of them.
    indexed_df = durable(
        _top_distinct_per_group(
            _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("rank")
    )
    pending_df = durable(_filter_valid_vectors(queries).distinct())
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (indexed_df, pending_df)
    ]
    (vector_count, _), (query_count, _) = shapes
    if not vector_count or not query_count:
        return create_inline_dataframe(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)

    hash_bits = max(1, math.ceil(math.log2(vector_count / settings.bucket_rows)))
    tables = HashTables.drawn(
        max(dimensions for _, dimensions in shapes),
        settings.tables,
        hash_bits,
        settings.seed,
    )
    num_probes = _tune_probe_count(indexed_df, pending_df, tables, k, settings)
    completed_dfs = []
    entries = durable(_with_buckets(indexed_df, tables, 1))
    while True:
        scored_df = _rerank_candidates(
            entries,
            durable(_with_buckets(pending_df, tables, num_probes)),
            tables.width,
            k,
            settings,
        )
        top_k_df = durable(
            _top_distinct_per_group(
                scored_df, ["query_id"], [F.desc("score"), "vec_id"], k
            )
        )
        completed_ids = top_k_df.filter(F.col("rank") == k).select("query_id")
        pending_df = pending_df.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        if num_probes >= tables.buckets or pending_df.isEmpty():
            return union_by_name([*completed_dfs, top_k_df]).select(
                "query_id", "rank", "vec_id", "score"
            )
        completed_dfs.append(top_k_df.join(completed_ids, "query_id", "semi"))
        num_probes = min(4 * num_probes, tables.buckets)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = rows.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return rows.filter(is_valid).select(F.col("vec_id").cast("bigint"), embedding)


def _top_distinct_per_group(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` distinct rows per group with their ``rank``. Tasks shuffle only their local top rows."""
    ranked_df = rows.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= count).distinct()


def _unit_vectors(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Rescale by a power of two first, which is exact, to avoid overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_top_k(queries: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return the ``k`` nearest ``rows`` for each query, with all their columns plus ``query_id`` and ``score``."""
    rows = rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _unit_vectors(queries, width)
    row_vectors = _unit_vectors(rows, width)
    # Round so that identical vectors tie regardless of the summation order in the matrix product.
    cosines = (query_vectors @ row_vectors.T).round(13)
    cosines[query_ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
    query_idx = []
    row_idx = []
    all_query_idx = np.arange(len(queries))
    for _ in range(min(k, len(rows))):
        best_idx = cosines.argmax(axis=1)
        has_match = np.isfinite(cosines[all_query_idx, best_idx])
        cosines[all_query_idx, best_idx] = -np.inf
        query_idx.append(all_query_idx[has_match])
        row_idx.append(best_idx[has_match])
    query_idx = np.concatenate(query_idx)
    row_idx = np.concatenate(row_idx)
    # Recompute each dot product separately so a pair gets an identical score in every hash table that finds it.
    scores = (query_vectors[query_idx] * row_vectors[row_idx]).sum(axis=1)
    return (
        rows.take(row_idx)
        .append_column("query_id", [query_ids[query_idx]])
        .append_column("score", [scores])
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _MAX_MATRIX_CELLS // cells_per_row)
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _with_buckets(rows: DataFrame, tables: HashTables, num_probes: int) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches, 2 * tables.width * num_probes):
            buckets = tables.probe(_unit_vectors(chunk, tables.width), num_probes)
            yield chunk.append_column(
                "buckets", matrix_to_list_array(buckets.reshape(len(chunk), -1))
            )

    return rows.mapInArrow(add_buckets, f"{rows.schema.toDDL()}, buckets array<bigint>")


def _tune_probe_count(
    indexed_df: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall on a query sample, relative to a full scan."""
    sample = (
        queries.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id"))
        .limit(settings.sample_queries)
        .toArrow()
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for chunk in _pieces(batches, max(len(sample), tables.width)):
            candidates = [
                pa.table(chunk),
                *(table.select(chunk.schema.names) for table in top_k),
            ]
            top_k = [_find_top_k(sample, pa.concat_tables(candidates), tables.width, k)]
        return (batch for table in top_k for batch in table.to_batches())

    nearest_df = indexed_df.mapInArrow(
        scan_partition, f"{indexed_df.schema.toDDL()}, query_id bigint, score double"
    )
    ground_truth = top_per_group(
        nearest_df, ["query_id"], [F.desc("score"), "vec_id"], k
    ).toArrow()
    if not len(ground_truth):
        return 1
    true_buckets = tables.probe(_unit_vectors(ground_truth, tables.width), 1)
    index_by_id = {
        query_id: i for i, query_id in enumerate(sample["vec_id"].to_pylist())
    }
    query_idx = [
        index_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()
    ]
    query_vectors, num_probes = _unit_vectors(sample, tables.width), 16
    while True:
        probed_buckets = np.concatenate(
            [tables.probe(vector[None], num_probes) for vector in query_vectors]
        )
        hits = np.array(
            [
                (probed_buckets[i] == buckets).any(axis=0)
                for i, buckets in zip(query_idx, true_buckets)
            ]
        )
        meets_recall = (
            np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= settings.recall
        )
        if meets_recall.any() or num_probes >= tables.buckets:
            return (
                int(meets_recall.argmax()) + 1 if meets_recall.any() else tables.buckets
            )
        num_probes *= 4


def _explode_buckets(
    queries: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode both inputs to one row per ``bucket``, dropping most entries in unprobed buckets before any shuffle."""
    bucket = F.explode("buckets").alias("bucket")
    query_buckets_df, entry_buckets_df = (
        df.select("vec_id", "embedding", bucket) for df in (queries, entries)
    )
    return query_buckets_df, prefilter_by_keys(
        entry_buckets_df, "bucket", query_buckets_df
    )


def _rerank_candidates(
    entries: DataFrame, queries: DataFrame, width: int, k: int, settings: SearchSettings
) -> DataFrame:
    """Return each query's ``k`` nearest entries per probed bucket. Skewed buckets are tiled by salting both sides."""
    sides = _explode_buckets(queries, entries)
    salt_cols = "query_pieces", "entry_pieces"
    tagged_df = union_by_name(
        df.select("bucket", F.lit(name).alias("side"))
        for df, name in zip(sides, salt_cols)
    )
    salt_counts = [
        F.ceil(F.count_if(F.col("side") == name) / settings.tile_rows).alias(name)
        for name in salt_cols
    ]
    skewed = Lookup.of(
        tagged_df.groupBy("bucket").agg(*salt_counts).filter(F.greatest(*salt_cols) > 1)
    )

    def add_salts(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("vec_id"), F.greatest(salt_col, F.lit(1)))
        other_salts = F.explode(
            F.sequence(F.lit(0), F.greatest(other_col, F.lit(1)) - 1)
        )
        return (
            lookup_join(df, skewed, "bucket", "left")
            .withColumn(salt_col, salt)
            .withColumn(other_col, other_salts)
        )

    empty = ddl_to_arrow_schema(_SCORES_SCHEMA).empty_table()

    def rerank(query_tile: pa.Table, rows: pa.Table) -> pa.Table:
        return (
            _find_top_k(query_tile, rows, width, k).select(empty.schema.names)
            if len(query_tile) and len(rows)
            else empty
        )

    salted_dfs = add_salts(sides[0], *salt_cols), add_salts(
        sides[1], *reversed(salt_cols)
    )
    return apply_to_cogroups(
        *salted_dfs, ["bucket", *salt_cols], rerank, _SCORES_SCHEMA
    )
