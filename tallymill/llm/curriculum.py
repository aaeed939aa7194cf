"""Mix sources using weights that change over training.

A source's *schedule* is a list of weights at evenly spaced points from the start of training (0) to its end (1),
linearly interpolated. Its integral is the source's cumulative demand for words. A document's training position is the
point at which that demand reaches the document's word offset within its source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import quoted
from tallymill.llm.texts import passthrough_columns
from tallymill.operators.ordering import with_rank
from tallymill.operators.parallel import shuffle_partition_count
from tallymill.sources.scratch import durable

MAX_EPOCHS = 3
# Mean weights of 1, 2 and 3, with the mix shifting from low-weight to high-weight sources as training progresses.
RAMPS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANGES_PER_PARTITION = 8
_PLAN_COLUMNS = ["size", "source_size", "target", "positions"]


def build_cyclic_schedules(
    docs: DataFrame, cycle: Sequence[Sequence[float]] = RAMPS
) -> DataFrame:
    """Assign each ``source`` its ``weights`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = with_rank(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.asc_nulls_last("source")],
    )
    schedules = F.lit([[float(weight) for weight in schedule] for schedule in cycle])
    return sources.select(
        "source",
        schedules[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its training ``positions``.

    ``schedules`` has one row per ``source``, with its ``weights``. A total of ``budget`` times the corpus word count
    is allocated in proportion to the integrals of the schedules. Each source is capped at ``max_epochs`` epochs, and
    any shortfall is redistributed to the others by weight. In each epoch, a source's documents are ordered by a seeded
    hash. A document is included whole if its midpoint is within the target, so a source deviates from its target by at
    most half a document.

    Null is treated as a regular source, and a source without a schedule gets no allocation. Texts that are null or
    have no words get no position. Duplicate rows count as separate documents. ``keep`` lists the passthrough columns,
    by default all except those replaced by the new ones. Sources are partitioned by hash range, so no single task has
    to process an entire source.
    """
    keep_cols = passthrough_columns(docs, keep, _PLAN_COLUMNS)
    plan = _build_plan(docs, keep_cols, schedules, budget, max_epochs, seed)
    return plan.drop("draw").toDF(*keep_cols, *_PLAN_COLUMNS)


def mix_by_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows in training order, unchanged, once for each position assigned by ``plan_curriculum``."""
    plan = _build_plan(docs, docs.columns, schedules, budget, max_epochs, seed)
    doc_cols = plan.columns[: len(docs.columns)]
    exploded = plan.select(*doc_cols, "draw", F.explode("positions").alias("position"))
    return exploded.orderBy("position", "draw").select(*doc_cols).toDF(*docs.columns)


def _build_plan(
    docs: DataFrame,
    keep_cols: Sequence[str],
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return ``keep_cols`` under internal aliases, the plan columns, and the per-source sort key ``draw``."""
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    aliases = {f"carried_{index}": name for index, name in enumerate(keep_cols)}
    range_bits = (_RANGES_PER_PARTITION * shuffle_partition_count(docs)).bit_length()
    rows = docs.select(
        *[F.col(quoted(name)).alias(alias) for alias, name in aliases.items()],
        _source_join_key(),
        F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("stretch", F.shiftright("draw", 64 - range_bits))

    range_sizes = durable(
        rows.groupBy("origin", "stretch").agg(F.sum("size").alias("words"))
    )
    preceding = (
        Window.partitionBy("origin")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = range_sizes.select(
        "origin", "stretch", F.zeroifnull(F.sum("words").over(preceding)).alias("start")
    )
    sources = range_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    offsets = offsets.join(
        _with_targets(sources, schedules, budget, max_epochs), "origin"
    )

    window = (
        Window.partitionBy("origin", "stretch")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.join(offsets, ["origin", "stretch"])
    joined = joined.withColumn(
        "middle", F.col("start") + F.sum("size").over(window) - F.col("size") / 2
    )
    midpoints = F.array(
        *[F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints, lambda midpoint: _inverse_demand(midpoint / F.col("target"))
    )
    return joined.select(
        *aliases, "size", "source_size", "target", positions.alias("positions"), "draw"
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _with_targets(
    sources: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``weights``, their cumulative integral at each point as ``demand``, and its ``target``."""
    raw_weights = F.col("weights").cast("array<double>")
    weights = F.when(
        F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    demand = """
        aggregate(sequence(1, size(weights) - 1), array(0D), (areas, k) ->
            array_append(areas, element_at(areas, -1) + (weights[k - 1] + weights[k]) / 2 / (size(weights) - 1)))
    """
    _validate_schedules(
        schedules.select(_source_join_key(), raw_weights.alias("weights"))
    )
    integrated = schedules.select(
        _source_join_key(), weights.alias("weights")
    ).withColumn("demand", F.expr(demand))
    sources = durable(sources.join(integrated, "origin", "left"))

    weight = F.zeroifnull(F.element_at("demand", -1))
    cap = F.col("source_size") * float(max_epochs)
    # Water-filling: each pass raises the level (words per unit of weight) to reallocate what capped sources cannot use.
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        capped_count, next_level = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining, uncapped_weight)
        ).first()
        if next_level is None or capped_count == prev_capped_count:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = max(level, next_level)
        prev_capped_count = capped_count


def _validate_schedules(schedules: DataFrame) -> None:
    is_valid = (F.size("weights") > 0) & F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    by_source = schedules.groupBy("origin").agg(
        F.count("*").alias("rows"), F.count_if(is_valid).alias("usable")
    )
    if invalid_row := by_source.filter("rows > 1 OR usable = 0").first():
        raise ValueError(
            f"source {invalid_row.origin.source!r} needs one schedule of finite weights, none negative"
        )


def _inverse_demand(fraction: Column) -> Column:
    """Invert ``demand`` to find the training position at which a source reaches ``fraction`` of its target."""
    weights = F.col("weights")
    demand = F.col("demand")
    steps = F.size(weights) - 1
    target_demand = fraction * F.element_at(demand, -1)
    step = (
        F.least(
            F.size(F.filter(demand, lambda cumulative: cumulative <= target_demand)),
            steps,
        )
        - 1
    )
    intercept = weights[step]
    slope = weights[step + 1] - weights[step]
    area = (target_demand - demand[step]) * steps
    # Solve intercept * x + slope * x^2 / 2 = area, using the form of the quadratic formula that allows a zero slope.
    offset = F.try_divide(
        2 * area,
        intercept
        + F.sqrt(F.greatest(intercept * intercept + 2 * slope * area, F.lit(0.0))),
    )
    return (step + F.zeroifnull(offset)) / steps
