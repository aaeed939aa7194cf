"""Sharding with fixed virtual slots: records hash to slots, and a small versioned map assigns slots to shards.

All per-record work uses DataFrame expressions. Only byte totals per slot are collected to the driver to update the map.
"""

import heapq
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.numbers import quoted
from tallymill.operators.joins import lookup_join

SLOTS = 4096
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean shard size.
TOLERANCE = 0.002


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length(F.col("text").cast("string"))).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, where ``owners[slot]`` is the slot's shard.

    Records are assigned to slots by text hash, so duplicates share a shard. If duplicates would make a slot larger than
    half a shard, that skewed slot is listed in ``scattered`` and its records are rehashed, salted with their id.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    scattered: frozenset[int]

    def slot(self) -> Column:
        return _virtual_slot(len(self.owners), self.scattered)

    def shard(self, slot: Column) -> Column:
        return F.expr(f"array({', '.join(map(str, self.owners))})")[slot]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version of the map under ``path``. Fails if the version already exists."""
        slot = F.col("id").cast("int")
        spark.range(0, len(self.owners), numPartitions=1).select(
            slot.alias("virtual_slot"),
            self.shard(slot).alias("shard"),
            slot.isin(sorted(self.scattered)).alias("scattered"),
            F.lit(self.shards).alias("shards"),
        ).write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version of the map, defaulting to the latest."""
        versions_df = spark.read.parquet(path)
        version = (
            versions_df.agg(F.max("version")).first()[0] if version is None else version
        )
        rows = sorted(
            versions_df.filter(F.col("version") == version).collect(),
            key=lambda row: row.virtual_slot,
        )
        if not rows:
            raise ValueError(f"{path} has no version {version}")
        salted_slots = frozenset(row.virtual_slot for row in rows if row.scattered)
        return cls(
            version, rows[0].shards, tuple(row.shard for row in rows), salted_slots
        )


def plan_shards(docs: DataFrame, num_shards: int, num_slots: int = SLOTS) -> SlotMap:
    """Build version 1 of a map that balances shards by bytes. Use far more slots than the largest future shard count."""
    return rebalance(docs, SlotMap(0, num_shards, (-1,) * num_slots, frozenset()))


def rebalance(
    docs: DataFrame,
    current: SlotMap,
    num_shards: int | None = None,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Build the next version of a map after data growth or a change in shard count. Most slots keep their shard."""
    num_slots = len(current.owners)
    num_shards = current.shards if num_shards is None else num_shards
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"shards must lie between 1 and the {num_slots} slots")
    loads = _slot_bytes(docs, num_slots, current.scattered)
    skew_threshold = sum(loads) / num_shards / 2
    salted_slots = current.scattered | {
        slot for slot, load in enumerate(loads) if load > skew_threshold
    }
    if salted_slots != current.scattered:
        loads = _slot_bytes(docs, num_slots, salted_slots)
    owners = _balance_slots(
        _assign_unowned_slots(current.owners, loads, num_shards),
        loads,
        num_shards,
        tolerance,
    )
    return SlotMap(current.version + 1, num_shards, owners, salted_slots)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null texts and ids are hashed like any other value. Duplicate rows are kept and assigned to the same shard.
    """
    return docs.withColumn("virtual_slot", slot_map.slot()).withColumn(
        "shard", slot_map.shard(F.col("virtual_slot"))
    )


def moved_records(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the rows whose shard differs between two map versions, with both ``old_shard`` and the new ``shard``."""
    assigned_df = assign_shards(docs, new_map).withColumn(
        "old_shard", old_map.shard(old_map.slot())
    )
    return assigned_df.filter(F.col("old_shard") != F.col("shard"))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> StructType:
    """Write the rows to ``path/shard=N``, sorted by slot and id, and return their schema.

    Rows are range-partitioned, so the number of tasks and files scales with the data rather than the shard count.
    """
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    assigned_df = assign_shards(docs, slot_map)
    assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)
    return assigned_df.schema


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read shards and add each row's 0-based ``position`` in its shard. An empty dataset requires ``schema``."""
    shards_df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = shards_df.metadataColumn("_metadata")
    file = metadata["file_path"].alias("file")
    min_key = F.min(F.struct("virtual_slot", "doc_id"))
    file_stats_df = shards_df.groupBy("shard", file).agg(
        F.count("*").alias("rows"), min_key.alias("first")
    )
    preceding_files = (
        Window.partitionBy("shard")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = file_stats_df.select(
        "file", F.zeroifnull(F.sum("rows").over(preceding_files)).alias("start")
    )

    col_names = [name for name in shards_df.columns if name.lower() != "position"]
    aliases = {f"carried_{i}": name for i, name in enumerate(col_names)}
    aliased_cols = [F.col(quoted(name)).alias(alias) for alias, name in aliases.items()]
    joined_df = lookup_join(
        shards_df.select(*aliased_cols, file, metadata["row_index"].alias("row")),
        offsets_df,
        "file",
    )
    return joined_df.select(*aliases, F.col("start") + F.col("row")).toDF(
        *col_names, "position"
    )


def _virtual_slot(num_slots: int, salted_slots: Collection[int]) -> Column:
    by_text, by_id = (
        F.pmod(F.xxhash64(*key), F.lit(num_slots)).cast("int")
        for key in (["text"], ["doc_id", "text"])
    )
    return (
        F.when(by_text.isin(sorted(salted_slots)), by_id).otherwise(by_text)
        if salted_slots
        else by_text
    )


def _slot_bytes(
    docs: DataFrame, num_slots: int, salted_slots: Collection[int]
) -> list[int]:
    bytes_by_slot = dict(
        docs.groupBy(_virtual_slot(num_slots, salted_slots))
        .agg(F.sum(record_size()))
        .collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]


def _shard_bytes(
    owners: Sequence[int], loads: Sequence[int], num_shards: int
) -> list[int]:
    totals = [0] * num_shards
    for owner, load in zip(owners, loads):
        if 0 <= owner < num_shards:
            totals[owner] += load
    return totals


def _assign_unowned_slots(
    owners: Sequence[int], loads: Sequence[int], num_shards: int
) -> list[int]:
    """Assign each unowned slot, largest first, to the least loaded shard. Empty slots are assigned round-robin."""
    new_owners = list(owners)
    shard_heap = sorted(
        (total, shard)
        for shard, total in enumerate(_shard_bytes(owners, loads, num_shards))
    )
    unowned_slots = [
        slot for slot, owner in enumerate(owners) if not 0 <= owner < num_shards
    ]
    for slot in sorted(unowned_slots, key=lambda slot: -loads[slot]):
        total, shard = shard_heap[0]
        heapq.heapreplace(shard_heap, (total + loads[slot], shard))
        new_owners[slot] = shard if loads[slot] else slot % num_shards
    return new_owners


def _balance_slots(
    owners: Sequence[int], loads: Sequence[int], num_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Greedily move slots to the smallest shard, from the largest shard with a slot smaller than their size gap."""
    owners, totals = list(owners), _shard_bytes(owners, loads, num_shards)
    shard_slots = [set() for _ in range(num_shards)]
    for slot, owner in enumerate(owners):
        shard_slots[owner].add(slot)
    allowed_gap = tolerance * sum(loads) / num_shards

    def find_slot_to_move(target: int) -> int | None:
        for source in sorted(range(num_shards), key=lambda shard: -totals[shard]):
            gap = totals[source] - totals[target]
            candidates = [
                (abs(gap - 2 * loads[slot]), slot)
                for slot in shard_slots[source]
                if 0 < loads[slot] < gap
            ]
            if candidates and gap > allowed_gap:
                return min(candidates)[1]
        return None

    while (slot := find_slot_to_move(target := totals.index(min(totals)))) is not None:
        source, owners[slot] = owners[slot], target
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        totals[source] -= loads[slot]
        totals[target] += loads[slot]
    return tuple(owners)
