"""Exact Jaccard similarity self-join of documents on word shingles.

Identical shingle sets are deduplicated, and sets with too many unique tokens to match are pruned. The rest are grouped
and searched through the token-group matrix. Candidates are never capped or sampled, so every similar pair is found.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.components import connected_components
from tallymill.llm.prefilter import prefilter_by_keys
from tallymill.llm.shingles import Similarity, compute_shingle_sets
from tallymill.llm.staging import Stage, staging
from tallymill.llm.texts import TextBatchFn, map_texts, pack_columns, unpack_columns
from tallymill.llm.token_groups import GROUP_SETS, TokenGroupMatrix, assign_groups
from tallymill.sources.scratch import durable

# A set is keyed by a 128-bit fingerprint, of which ``mark`` is the first half.
_SET_KEY_COLUMNS = ["mark", "check"]
_SKETCH_SCHEMA = (
    "mark bigint, check bigint, size bigint, signature bigint, tokens array<bigint>"
)
# Ratio of a truncated hash's range to the number of values it must distinguish.
_SPARSENESS = 64


def near_duplicate_components(
    docs: DataFrame, rule: Similarity = Similarity(), group_sets: int = GROUP_SETS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle length is one shingle;
    a text that is null or has no words matches nothing. Each id is assumed to identify one text. Duplicate rows each
    get a result, and a row with a null id matches nothing and has a null component. Other columns are ignored.

    Matching runs in two passes to avoid comparing all pairs in a large near-duplicate cluster. The first compares each
    group with its own members and with those that have it as their hub, which connects such clusters. The second
    verifies all remaining candidates, but only between sets that are not yet connected.
    """
    with staging(docs.sparkSession, "near-duplicates") as stage:
        sketches, sets, matrix = _build_index(docs, rule, group_sets, stage)
        intra_group_edges = matrix.members.select("id", "root")
        roots = connected_components(
            intra_group_edges.union(matrix.linked_roots(stage(matrix.hub_pairs()))),
            stage,
        )
        labelled = stage(
            _keep_most_frequent_label(
                _relabel_with_roots(
                    matrix.members.withColumn("label", F.col("id")), roots
                )
            )
        )
        new_edges = stage(matrix.linked_roots(stage(matrix.pairs_between(labelled))))
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges), stage)

        labels = stage(
            _relabel_with_roots(
                sets.select(*_SET_KEY_COLUMNS, F.col("id").alias("label")), roots
            )
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")
        ).alias("component_id")
        rows = sketches.join(labels, _SET_KEY_COLUMNS, "left")
        return durable(
            rows.select("doc_id", F.col("size").alias("n_shingles"), component)
        )


def find_similar_pairs(
    docs: DataFrame, rule: Similarity = Similarity(), group_sets: int = GROUP_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set's id is its smallest ``doc_id``. Pairs have ``set_id`` < ``other_set_id`` and a ``similarity``; the mapping
    has ``doc_id`` and ``set_id`` for every row with an id and at least one word. A near-duplicate cluster produces a
    quadratic number of pairs, so prefer ``near_duplicate_components`` when only connectivity is needed.
    """
    with staging(docs.sparkSession, "similar-pairs") as stage:
        sketches, sets, matrix = _build_index(docs, rule, group_sets, stage)
        inter_group_pairs = matrix.pairs_between(
            matrix.members.withColumn("label", F.col("group"))
        )
        intra_group_pairs = matrix.unions.filter(F.size("ids") > 1).select(
            "group", F.col("group").alias("other")
        )
        edges = matrix.linked_sets(stage(inter_group_pairs.union(intra_group_pairs)))
        id_cols = F.least("id", "other_id").alias("set_id"), F.greatest(
            "id", "other_id"
        ).alias("other_set_id")
        membership = (
            _filter_linkable(sketches)
            .join(sets, _SET_KEY_COLUMNS)
            .select("doc_id", F.col("id").alias("set_id"))
        )
        return durable(edges.select(*id_cols, "similarity")), durable(membership)


def count_links(
    docs: DataFrame, rule: Similarity = Similarity(), group_sets: int = GROUP_SETS
) -> DataFrame:
    """Return each row's ``doc_id``, ``component_id`` and ``n_links``, the number of other documents similar to it.

    Exact duplicates are counted without generating pairs, but a near-duplicate cluster is as expensive as in
    ``find_similar_pairs``. Duplicate rows count as one document, and each gets a result. A row with a null id or no
    words has no links.
    """
    edges, membership = find_similar_pairs(docs, rule, group_sets)
    edges = edges.drop("similarity")
    members = membership.groupBy("doc_id").agg(F.min("set_id").alias("set_id"))
    with staging(docs.sparkSession, "link-counts") as stage:
        members = stage(members)
        counts = stage(members.groupBy("set_id").agg(F.count("*").alias("copies")))
        adjacency = edges.union(edges.select("other_set_id", "set_id"))
        neighbour_counts = adjacency.join(
            counts.toDF("other_set_id", "copies"), "other_set_id"
        ).select(*counts.columns)
        degrees = (
            neighbour_counts.union(counts)
            .groupBy("set_id")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        sets = stage(
            _relabel_with_roots(
                degrees.withColumn("label", F.col("set_id")),
                connected_components(edges, stage),
            )
        )
        rows = docs.select(F.col("doc_id").cast("bigint")).join(
            members.join(sets, "set_id"), "doc_id", "left"
        )
        component = F.coalesce("label", "doc_id").alias("component_id")
        return durable(
            rows.select("doc_id", component, F.zeroifnull("n_links").alias("n_links"))
        )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with its columns unchanged.

    Documents with no words are singleton components, and all rows with a null id are kept.
    """
    components = near_duplicate_components(docs, rule)
    drop_ids = components.filter("doc_id != component_id").select(
        F.col("doc_id").alias("id")
    )
    rows = pack_columns(docs)
    rows = rows.withColumn(
        "id", rows[[name.lower() for name in docs.columns].index("doc_id")]
    )
    is_first = F.row_number().over(Window.partitionBy("id").orderBy("text")) == 1
    deduplicated = (
        rows.filter("id IS NOT NULL")
        .join(drop_ids, "id", "anti")
        .withColumn("first", is_first)
        .filter("first")
    )
    return unpack_columns(deduplicated, docs).union(
        docs.filter(F.col("doc_id").isNull())
    )


def _build_index(
    docs: DataFrame, rule: Similarity, group_sets: int, stage: Stage
) -> tuple[DataFrame, DataFrame, TokenGroupMatrix]:
    """Build the per-row sketches, the distinct sets with their ``id``, and the token-group matrix of candidate sets."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Sketch twice the fraction of unique tokens that a matching set may have: enough to rule out most sets.
    sketch_fraction = min(1.0, 2 * (100 - rule.percent) / 100)
    sketches = stage(
        map_texts(
            texts,
            lambda: _make_sketcher(rule, sketch_fraction),
            _SKETCH_SCHEMA,
            keep=["doc_id"],
        )
    )
    sets = stage(
        _filter_linkable(sketches)
        .groupBy(*_SET_KEY_COLUMNS, "size", "signature")
        .agg(F.min("doc_id").alias("id"))
    )

    grouped = assign_groups(
        stage(_filter_candidate_sets(sets, sketches, sketch_fraction, rule)), group_sets
    )
    candidates = stage(
        grouped.select("id", F.col("mark").alias("wanted_mark"), "group")
    )
    candidate_texts = prefilter_by_keys(
        texts.toDF("id", "text"), "id", candidates
    ).join(candidates, "id")
    full_sets = map_texts(
        candidate_texts,
        lambda: _make_sketcher(rule, 1.0),
        _SKETCH_SCHEMA,
        keep=candidates.columns,
    )
    return (
        sketches,
        sets,
        TokenGroupMatrix.of(full_sets.filter("mark = wanted_mark"), rule, stage),
    )


def _make_sketcher(rule: Similarity, fraction: float) -> TextBatchFn:
    """Return a function that sketches shingle sets, keeping the tokens in the lowest ``fraction`` of the hash range."""
    max_hash = max(int(fraction * 2**64) - 1, 0) - 2**63

    def sketch(texts: pa.StringArray) -> tuple:
        sets = list(compute_shingle_sets(texts, rule.words))
        hash_hi, hash_lo = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
            .reshape(-1, 2)
            .T
        )
        signatures = [tokens[0] if len(tokens) else None for tokens in sets]
        sketch_tokens = [
            tokens[: tokens.searchsorted(max_hash, side="right")] for tokens in sets
        ]
        return hash_hi, hash_lo, list(map(len, sets)), signatures, sketch_tokens

    return sketch


def _filter_linkable(sketches: DataFrame) -> DataFrame:
    return sketches.filter("size > 0 AND doc_id IS NOT NULL")


def _filter_candidate_sets(
    sets: DataFrame, sketches: DataFrame, sketch_fraction: float, rule: Similarity
) -> DataFrame:
    """Prune sets whose sketch alone has too many tokens unique to that set to meet the similarity threshold.

    A token appears in the sketches of either all or none of the sets that contain it, so pruning is exact. Token and
    owner hashes are truncated for the shuffle to just enough bits to keep collisions rare. Colliding tokens appear
    shared and colliding owners are all kept, so neither causes false negatives.
    """
    set_count, token_count = sets.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    owner_hash = F.pmod("mark", F.lit(_SPARSENESS * set_count + 1))
    token_hash = F.pmod(
        "token", F.lit(int(_SPARSENESS * token_count * sketch_fraction) + 1)
    )
    tokens = _filter_linkable(sketches).select(
        owner_hash.alias("owner"), F.explode("tokens").alias("token")
    )
    owners = tokens.groupBy(token_hash).agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_token_counts = (
        owners.filter("owner = last")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    set_stats = sets.withColumn("owner", owner_hash).join(
        unique_token_counts, "owner", "left"
    )
    set_stats = set_stats.withColumn(
        "namesakes", F.count("*").over(Window.partitionBy("owner"))
    )
    is_candidate = rule.may_link(
        F.col("size") - F.zeroifnull("private"), F.col("size")
    ) | (F.col("namesakes") > 1)
    return set_stats.filter(is_candidate).select(*sets.columns)


def _relabel_with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``label`` that appears as a node in ``roots`` with its root."""
    joined = df.join(roots.toDF("label", "lower_label"), "label", "left")
    return joined.withColumn("label", F.coalesce("lower_label", "label")).drop(
        "lower_label"
    )


def _keep_most_frequent_label(members: DataFrame) -> DataFrame:
    """Keep the most frequent ``label`` in each group, and relabel the other members with the group id.

    This can only add candidates, and lets sets that are similar but below the threshold be processed per group.
    """
    mode = F.mode("label", deterministic=True).over(Window.partitionBy("group"))
    return members.withColumn(
        "label", F.when(F.col("label") == mode, mode).otherwise(F.col("group"))
    )
