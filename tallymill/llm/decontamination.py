"""Benchmark decontamination: find the passages that documents share with evaluation items."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import quoted
from tallymill.llm.texts import (
    passthrough_columns,
    map_texts,
    pack_columns,
    unpack_columns,
)
from tallymill.llm.wu_manber import WindowSearch
from tallymill.operators.columns import union_by_name

WINDOW_WORDS = 10
# The search tables for this much benchmark text take about 50 MB in each Python worker.
PART_BYTES = 8 << 20

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MATCHES_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search each full ``text`` for every ``window``-word n-gram of a benchmark item, or the whole item if shorter.

    ASCII case and punctuation are ignored. Adds ``n_words``, the matched word ``spans`` (zero-based, ``stop``
    exclusive), their total length ``n_hit``, and the sorted ``item_ids`` as strings. Null text is treated as empty in
    both inputs. Items with a null id still match but are not listed, and duplicate items count once. Returns one row
    per input row. ``keep`` lists the passthrough columns, by default all except those replaced by the new ones.

    The benchmark is broadcast in parts of at most ``part_bytes`` plus one item. With a single part the corpus is
    scanned once, without a shuffle. Each additional part requires another scan, whose matches are joined back in.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keep_cols = passthrough_columns(
        docs, keep, ["n_words", "spans", "item_ids", "n_hit"]
    )
    scan_cols = list(dict.fromkeys([*keep_cols, "text"]))
    searches = _build_part_searches(benchmark, window, part_bytes)
    first_search = next(searches)
    extra_hits = [_search_documents(docs, search, ["text"]) for search in searches]
    if extra_hits:
        matches = _merge_matches(
            _search_documents(docs, first_search, scan_cols),
            union_by_name(extra_hits),
            keep_cols,
        )
    else:
        matches = _search_documents(docs, first_search, keep_cols)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return matches.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_overlap`` finds a match, preserving all columns. Null and empty texts are kept."""
    matches = find_overlap(pack_columns(docs), benchmark, window)
    return unpack_columns(matches.filter(F.col("n_hit") == 0), docs)


def _build_part_searches(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Iterator[WindowSearch]:
    """Yield a ``WindowSearch`` for each part of the benchmark. An empty benchmark still yields one."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8(F.col("text").cast("string"))
    )
    ids, texts, size_bytes = [], [], 0
    for item_id, text in items.filter(F.col("text").isNotNull()).toLocalIterator():
        if size_bytes >= part_bytes:
            yield WindowSearch(ids, texts, window)
            ids, texts, size_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size_bytes += len(f"{item_id}{text}".encode())
    yield WindowSearch(ids, texts, window)


def _search_documents(
    docs: DataFrame, search: WindowSearch, keep: Sequence[str]
) -> DataFrame:
    return map_texts(docs, lambda: search, _MATCHES_SCHEMA, keep)


def _merge_matches(
    matches: DataFrame, others: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Merge hits from the other parts into ``matches`` by text hash, deduplicating them before aggregation."""
    hits = (
        others.filter(F.size("spans") > 0)
        .select(F.sha2("text", 256).alias("digest"), "spans", "item_ids")
        .distinct()
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    hits_by_digest = hits.groupBy("digest").agg(*agg_exprs).alias("more")
    joined = matches.alias("own").join(
        hits_by_digest, F.sha2("own.text", 256) == F.col("more.digest"), "left"
    )

    def union_arrays(name: str) -> Column:
        return F.sort_array(
            F.coalesce(F.array_union(f"own.{name}", f"more.{name}"), f"own.{name}")
        )

    cols = [f"own.{quoted(name)}" for name in (*keep_cols, "n_words")]
    return joined.select(
        *cols,
        _merged(union_arrays("spans")).alias("spans"),
        union_arrays("item_ids").alias("item_ids"),
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``, which must be sorted in ascending order."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField("stop", F.greatest(last["stop"], span["stop"]))
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last["stop"], merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_span)
