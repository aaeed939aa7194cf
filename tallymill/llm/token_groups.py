"""Token-group matrix index (based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search").

Similar sets are partitioned into small groups, and the matrix records which tokens occur in each group's union. It
is stored both by column (one record per group with its token union) and by row (an inverted index of tokens shared
by multiple groups). The inverted index finds each set's candidate groups, whose similarity upper bound may reach
the threshold, and the columns are used to compute that bound.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import ragged
from tallymill.llm.prefilter import prefilter_by_keys
from tallymill.llm.shingles import Group, Similarity
from tallymill.llm.staging import Stage
from tallymill.operators.ordering import with_running_total
from tallymill.sources.inline import ddl_to_arrow_schema

# Maximum sets and tokens per group, whichever is reached first. A set at the boundary may exceed the token limit.
GROUP_SETS = 128
GROUP_TOKENS = 1 << 17

_UNION_SCHEMA = "ids array<bigint>, sizes array<bigint>, tokens array<bigint>, holders binary, roots array<bigint>"
_UNION_COLUMNS = ("ids", "sizes", "tokens", "holders", "roots")
_MEMBERS_SCHEMA = "group bigint, id bigint, size bigint, root bigint, reach bigint, probes array<bigint>, hub bigint"
_ROWS_PER_BATCH = 256


def assign_groups(sets: DataFrame, max_sets_per_group: int = GROUP_SETS) -> DataFrame:
    """Add a ``group`` column to sets with an ``id``, a ``size`` and a ``signature`` (their minimum token).

    The probability that two sets share a signature approximates their similarity. Sets with the same signature are
    sorted by size and split into bounded groups, even for skewed signatures. Grouping affects only the cost of the
    search, never its result.
    """
    weight = F.greatest("size", F.lit(GROUP_TOKENS // max_sets_per_group))
    totals = with_running_total(sets, ["signature"], ["size", "id"], weight, "filled")
    return totals.withColumn(
        "group",
        F.xxhash64("signature", F.floor((F.col("filled") - weight) / GROUP_TOKENS)),
    )


@dataclass(frozen=True)
class TokenGroupMatrix:
    """Index for finding similar sets across groups.

    ``unions`` stores the matrix columns. ``crossings`` is the inverted index of (``token``, ``group``) pairs for
    tokens shared by multiple groups.

    ``members`` has one row per set. Each set searches only for matches of equal or greater size, using these columns:

    - ``probes``: the tokens in its rarest-first prefix that also occur in other groups. Every such match in another
      group contains at least one of them.
    - ``reach``: the maximum size of a set whose search can match it.
    - ``root``: the smallest id connected to it within its group.
    - ``hub``: the largest group that contains its most frequent probe token.
    """

    rule: Similarity
    unions: DataFrame
    crossings: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, rule: Similarity, stage: Stage) -> "TokenGroupMatrix":
        """Build the matrix from sets with ``id``, ``tokens`` and ``group`` columns."""
        grouped = sets.groupBy("group").agg(
            F.collect_set(F.struct("id", "tokens")).alias("sets")
        )
        unions = stage(
            _map_rows(
                grouped,
                lambda rows: _build_group_unions(rows, rule),
                f"group bigint, {_UNION_SCHEMA}",
            )
        )

        # The fractional part breaks ties between groups of equal size consistently across tokens.
        hub_score = F.size("ids") + F.pmod("group", F.lit(1 << 30)) / (1 << 30)
        postings = unions.select(
            "group", hub_score.alias("fullness"), F.explode("tokens").alias("token")
        )
        stats = postings.groupBy("token").agg(
            F.count("*").alias("groups"), F.max_by("group", "fullness").alias("hub")
        )
        shared_tokens = stage(stats.filter("groups > 1"))
        index = stage(
            prefilter_by_keys(postings.drop("fullness"), "token", shared_tokens).join(
                shared_tokens, "token"
            )
        )

        shared = index.groupBy("group").agg(
            F.collect_list(F.struct("token", "groups", "hub")).alias("shared")
        )
        enriched = unions.join(
            shared.select("group", "shared.token", "shared.groups", "shared.hub"),
            "group",
            "left",
        )
        members = stage(
            _map_rows(
                enriched, lambda rows: _expand_members(rows, rule), _MEMBERS_SCHEMA
            )
        )
        return cls(rule, unions, index.select("token", "group"), members)

    def hub_pairs(self) -> DataFrame:
        """Pair each ``group`` with the ``other`` groups that are hubs of its members, giving at most one pair per set."""
        return (
            self.members.filter("hub != group")
            .select("group", F.col("hub").alias("other"))
            .distinct()
        )

    def pairs_between(self, labelled_df: DataFrame) -> DataFrame:
        """Return candidate (``group``, ``other``) pairs that may contain matching sets with different labels.

        ``labelled_df`` is ``members`` with a ``label`` column. Probes are aggregated by label before the join with
        the index, so sets with the same label are never paired, however many there are.
        """
        probes = labelled_df.select(
            "group", "label", "size", F.explode("probes").alias("token")
        )
        size_range = F.min("size").alias("smallest"), F.max("size").alias("largest")
        targets = labelled_df.groupBy(
            F.col("group").alias("other"), F.col("label").alias("other_label")
        ).agg(F.min("size").alias("other_size"), F.max("reach").alias("reach"))
        size_filter = (F.col("smallest") <= F.col("reach")) & self.rule.may_link(
            F.col("largest"), F.col("other_size")
        )
        postings = (
            prefilter_by_keys(self.crossings, "token", probes)
            .toDF("token", "other")
            .join(targets, "other")
        )
        by_label = probes.groupBy("token", "label").agg(*size_range)
        candidates = by_label.join(postings, "token").filter(
            (F.col("label") != F.col("other_label")) & size_filter
        )
        by_group = probes.groupBy("token", "label", "group").agg(*size_range)
        pairs = by_group.join(
            candidates.drop("smallest", "largest"), ["token", "label"]
        ).filter(size_filter)
        return pairs.filter("group != other").select("group", "other").distinct()

    def linked_roots(self, pairs: DataFrame) -> DataFrame:
        """Return the root pairs of matching sets, deduplicated within each group pair in ``pairs``."""
        return self._opened(pairs, _find_linked_roots, "root bigint, other_root bigint")

    def linked_sets(self, pairs: DataFrame) -> DataFrame:
        """Return all set matches across the group ``pairs``, with the smaller set first and ties broken by id."""
        return self._opened(
            pairs, _find_linked_sets, "id bigint, other_id bigint, similarity double"
        )

    def _opened(self, pairs: DataFrame, match_fn: Callable, schema: str) -> DataFrame:
        rule = self.rule
        other_unions = self.unions.toDF(
            "other", *(f"other_{name}" for name in _UNION_COLUMNS)
        )
        joined = pairs.join(prefilter_by_keys(self.unions, "group", pairs), "group")
        joined = joined.join(prefilter_by_keys(other_unions, "other", pairs), "other")
        return _map_rows(joined, lambda rows: match_fn(rows, rule), schema)


def _map_rows(
    df: DataFrame,
    flat_map_fn: Callable[[pa.RecordBatch], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``flat_map_fn`` to small batches of groups and return the rows it yields as a DataFrame."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                if columns := list(
                    zip(*flat_map_fn(batch.slice(start, _ROWS_PER_BATCH)))
                ):
                    yield pa.record_batch(list(map(list, columns)), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _load_groups(
    rows: pa.RecordBatch, prefix: str = ""
) -> Iterator[tuple[Group, np.ndarray]]:
    """Deserialise each row into a ``Group`` and the root ids of its members."""
    columns = (
        ragged.sequences(rows[prefix + name])
        for name in ("ids", "sizes", "tokens", "roots")
    )
    for ids, sizes, tokens, roots, bitmap in zip(
        *columns, rows[prefix + "holders"].to_pylist()
    ):
        yield Group(
            ids, sizes, tokens, np.frombuffer(bitmap, np.uint8).reshape(len(tokens), -1)
        ), roots


def _build_group_unions(rows: pa.RecordBatch, rule: Similarity) -> Iterator[tuple]:
    ids, tokens = rows["sets"].flatten().flatten()
    ids = ids.to_numpy()
    tokens = ragged.sequences(tokens)
    offsets = ragged.offsets_of(rows["sets"].value_lengths())
    for group_id, start, stop in zip(rows["group"].to_pylist(), offsets, offsets[1:]):
        group = Group.of(ids[start:stop], tokens[start:stop])
        yield group_id, group.ids, group.sizes, group.tokens, group.holders.tobytes(), group.roots(
            rule
        )


def _expand_members(rows: pa.RecordBatch, rule: Similarity) -> Iterator[tuple]:
    shared = zip(*(ragged.sequences(rows[name]) for name in ("token", "groups", "hub")))
    for group_id, (group, roots), (tokens, counts, hubs) in zip(
        rows["group"].to_pylist(), _load_groups(rows), shared
    ):
        frequency_order = np.lexsort((tokens, counts))
        tokens = tokens[frequency_order]
        hubs = hubs[frequency_order]
        incidence = group.held()
        shared_rows = np.searchsorted(group.tokens, tokens)
        in_multiple_sets = incidence.sum(axis=1) > 1
        in_multiple_sets[shared_rows] = True
        max_overlaps = incidence[in_multiple_sets].sum(axis=0, dtype=np.int64)
        size_limits = np.minimum(
            group.sizes, rule.largest_partner(max_overlaps, group.sizes)
        )
        for set_id, size, root, limit, mask in zip(
            group.ids, group.sizes, roots, size_limits, incidence[shared_rows].T
        ):
            # Tokens unique to this group are the rarest, so they count towards the prefix but yield no candidates.
            token_indices = np.flatnonzero(mask)
            probes = token_indices[
                : max(rule.probes(size) - (size - len(token_indices)), 0)
            ]
            yield group_id, set_id, size, root, limit, tokens[probes], (
                hubs[probes[-1]] if len(probes) else None
            )


def _find_linked_roots(rows: pa.RecordBatch, rule: Similarity) -> Iterator[tuple]:
    for (group, roots), (other, other_roots) in zip(
        _load_groups(rows), _load_groups(rows, "other_")
    ):
        left, right, _ = group.links_to(other, rule)
        yield from set(zip(roots[left].tolist(), other_roots[right].tolist()))


def _find_linked_sets(rows: pa.RecordBatch, rule: Similarity) -> Iterator[tuple]:
    for (group, _), (other, _) in zip(_load_groups(rows), _load_groups(rows, "other_")):
        left, right, overlaps = group.links_to(other, rule)
        ids = group.ids[left]
        other_ids = other.ids[right]
        sizes = group.sizes[left]
        other_sizes = other.sizes[right]
        is_ordered = (sizes < other_sizes) | (
            (sizes == other_sizes) & (ids < other_ids)
        )
        yield from zip(
            ids[is_ordered],
            other_ids[is_ordered],
            (overlaps / (sizes + other_sizes - overlaps))[is_ordered],
        )
