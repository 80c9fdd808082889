"""Interleave sources to match target weights using Pfair scheduling (Baruah et al., 1996).

The mix is a sequence of *slots*, each holding one block of documents from a single source. Block
``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before
``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
in any prefix of the mix, every source is less than one block away from its exact share.

Slots are partitioned into *periods* that are scheduled in parallel, with the same result as a
single sequential pass. This requires each period to know the backlog from the previous one:

1. A trial pass schedules each period assuming no backlog. Blocks it cannot fit are carried over.
2. From its other blocks and its incoming backlog, each period takes the earliest deadlines. This
   costs one step per period rather than per slot, and gives each source's completed block count at
   the start of the next period.
3. Each period is scheduled starting from those counts.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.expressions import (
    let,
    null_to_empty,
    integer_divide,
    multiply_as_decimal,
)
from gridcast.llm.workspace import Store, materialize, scratch_tables
from gridcast.operators.skew import (
    lookup_join,
    with_running_totals,
    repartition_for_compute,
)

PERIOD = 3600
# Capped because each period is scheduled from a single row that lists all sources.
MAX_SOURCES = 100_000
# Upper bound on periods * sources in a single row when propagating the backlog.
CARRY_CELLS = 200_000
# Approximate number of documents per bucket when shuffling a source.
BUCKET_DOCS = 256


def _weighted_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None, temperature: float
) -> DataFrame:
    """Return ``source``, ``docs`` count and ``weight`` for non-empty sources with positive weight."""
    if weights is None:
        weight = F.pow("docs", 1 / temperature)
    else:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    counts = docs.groupBy("source").agg(F.count("*").alias("docs"))
    return counts.withColumn("weight", weight).filter("weight > 0")


def _quantize_weights(sources: DataFrame) -> tuple[DataFrame, int]:
    """Return the sources with a row ``number`` and integer ``share``, plus the sum of the shares.

    Weights are scaled by a power of two, preserving their ratios, so the total uses about 62 bits.
    """
    total_weight, max_docs_per_weight = sources.agg(
        F.sum("weight"), F.max(F.col("docs") / F.col("weight"))
    ).first()
    if total_weight and total_weight * max_docs_per_weight >= 2**56:
        raise ValueError(
            "A weight is so small that the positions of its documents would overflow."
        )
    scale = math.ldexp(1, 62 - math.frexp(total_weight or 1)[1])
    quantized = sources.select(
        "source",
        "docs",
        F.ceil(F.col("weight") * scale).alias("share"),
        F.row_number().over(Window.orderBy("source")).alias("number"),
    )
    return quantized, quantized.agg(F.sum("share")).first()[0] or 1


def _release_slot(block: Column, share: Column, total_shares: int) -> Column:
    return integer_divide(multiply_as_decimal(block, total_shares), share)


def _deadline_slot(block: Column, share: Column, total_shares: int) -> Column:
    return integer_divide(
        multiply_as_decimal(block + 1, total_shares) + (share - 1), share
    )


def _count_released_before(slot: Column, share: Column, total_shares: int) -> Column:
    return integer_divide(
        multiply_as_decimal(slot, share) + (total_shares - 1), total_shares
    )


def _count_released_per_source(slot: Column, total_shares: int) -> Column:
    """Count the blocks released before ``slot`` for each entry in the row's ``sources`` array."""
    return F.transform(
        "sources",
        lambda source: F.least(
            _count_released_before(slot, source["share"], total_shares),
            source["blocks"],
        ),
    )


def _schedule_period(completed: Column, period: int, total_shares: int) -> Column:
    """Schedule one period beginning at ``start``, breaking ties by the lowest source number.

    Returns a struct with the scheduled blocks in ``order`` and each source's ``next`` pending block.
    """
    sources = F.col("sources")
    end = F.col("start") + period

    def build_candidate(block: Column, index: Column) -> Column:
        source = sources[index]
        release = F.when(
            block < source["blocks"],
            _release_slot(block, source["share"], total_shares),
        ).otherwise(end)
        deadline = _deadline_slot(block, source["share"], total_shares)
        fields = {
            "slot": release,
            "deadline": deadline,
            "number": source["number"],
            "block": block,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def fill_next_slot(state: Column, _: Column) -> Column:
        def advance_state(selected: Column) -> Column:
            def advance_candidate(candidate: Column, index: Column) -> Column:
                is_selected = candidate["number"] == selected["number"]
                return F.when(
                    is_selected, build_candidate(candidate["block"] + 1, index)
                ).otherwise(candidate)

            next_state = F.struct(
                (selected["slot"] + 1).alias("free"),
                F.transform(state["next"], advance_candidate).alias("next"),
                F.concat(state["order"], F.array(selected)).alias("order"),
            )
            return F.when(selected["slot"] < end, next_state).otherwise(state)

        def clamp_to_free_slot(candidate: Column) -> Column:
            return candidate.withField(
                "slot", F.greatest(candidate["slot"], state["free"])
            )

        return let(
            F.array_min(F.transform(state["next"], clamp_to_free_slot)), advance_state
        )

    candidates_type = (
        "array<struct<slot: long, deadline: long, number: int, block: long>>"
    )
    initial_state = F.struct(
        "start", F.transform(completed, build_candidate), F.array()
    )
    initial_state = initial_state.cast(
        f"struct<free: long, next: {candidates_type}, order: {candidates_type}>"
    )
    num_steps = F.least(
        _sum(_count_released_per_source(end, total_shares)) - _sum(completed),
        F.lit(period),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), num_steps.cast("int")), initial_state, fill_next_slot
    )


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _carry_over_progress(
    completed: Column, trial: Column, period: int, total_shares: int
) -> Column:
    """Count blocks completed after a period: all due blocks, then trial blocks by earliest deadline."""
    sources = F.col("sources")

    def include_due_blocks(count: Column, source: Column) -> Column:
        due_count = integer_divide(
            multiply_as_decimal(trial["start"] + period, source["share"]), total_shares
        )
        return F.greatest(count, F.least(due_count, source["blocks"]))

    def fill_free_slots(counts: Column) -> Column:
        def priority_key(count: Column, index: Column) -> Column:
            deadline = _deadline_slot(
                count, sources[index]["share"], total_shares
            ).alias("deadline")
            return F.when(
                count < trial["reached"][index],
                F.struct(deadline, index.alias("index")),
            )

        def increment_selected(cutoff: Column) -> Column:
            return F.transform(
                counts,
                lambda n, index: F.when(
                    priority_key(n, index) <= cutoff, n + 1
                ).otherwise(n),
            )

        free_slots = (period + _sum(completed) - _sum(counts)).cast("int")
        selected = F.slice(
            F.sort_array(F.array_compact(F.transform(counts, priority_key))),
            1,
            free_slots,
        )
        return let(F.array_max(selected), increment_selected)

    return let(F.zip_with(completed, sources, include_due_blocks), fill_free_slots)


def _find_busy_periods(sources: DataFrame, period: int, total_shares: int) -> DataFrame:
    """Return the ``start`` slot of each period that may have pending blocks.

    ``spell`` identifies a run of consecutive periods, and ``leg`` a bounded-size segment of that run.
    """
    if (num_sources := sources.count()) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them more coarsely."
        )
    share = F.col("share")
    last_block = F.col("blocks") - 1
    # Blocks one stride apart are released at most one period apart.
    stride = F.greatest(
        integer_divide(multiply_as_decimal(share, period), total_shares), F.lit(1)
    )
    block = F.explode(
        F.array_append(
            F.sequence(F.lit(0).cast("long"), last_block, stride), last_block
        )
    )
    release_period = integer_divide(
        _release_slot(F.col("block"), share, total_shares), period
    )
    # Each source has a backlog of at most one block.
    pending_periods = F.sequence(
        release_period, release_period + math.ceil(num_sources / period)
    )
    period_indices = (
        sources.withColumn("block", block)
        .select(F.explode(pending_periods).alias("n"))
        .distinct()
    )
    run_id = F.col("n") - F.row_number().over(Window.orderBy("n"))
    offset_in_run = F.col("n") - F.min("n").over(Window.partitionBy("spell"))
    segment = integer_divide(
        offset_in_run, max(CARRY_CELLS // max(num_sources, 16), 1)
    ).alias("leg")
    start = (F.col("n") * period).alias("start")
    return period_indices.withColumn("spell", run_id).select(start, "spell", segment)


def _with_sources(periods: DataFrame, sources: DataFrame) -> DataFrame:
    source_list = sources.agg(
        F.sort_array(F.collect_list(F.struct("number", "share", "blocks")))
    )
    return periods.withColumn("sources", F.explode(F.array(source_list.scalar())))


def _compute_start_progress(
    trials: DataFrame, sources: DataFrame, period: int, total_shares: int, store: Store
) -> DataFrame:
    """Count blocks ``done`` before each period, processing all runs in parallel, one segment at a time."""

    def append_next_state(states: Column, trial: Column) -> Column:
        return F.array_append(
            states,
            _carry_over_progress(F.element_at(states, -1), trial, period, total_shares),
        )

    sorted_trials = F.sort_array(F.collect_list(F.struct("start", "reached"))).alias(
        "trials"
    )
    initial_states = F.array(
        F.coalesce(
            "carried",
            _count_released_per_source(F.col("trials")[0]["start"], total_shares),
        )
    )
    states = F.aggregate(
        "trials", initial_states.cast("array<array<long>>"), append_next_state
    ).alias("done")
    carryover = trials.select("spell", F.col("reached").alias("carried")).limit(0)
    segments = []
    for segment in range(1 + (trials.agg(F.max("leg")).first()[0] or 0)):
        runs = (
            trials.filter(F.col("leg") == segment).groupBy("spell").agg(sorted_trials)
        )
        runs = _with_sources(runs.join(carryover, "spell", "left"), sources)
        segments.append(store(runs.select("spell", "trials.start", states)))
        carryover = segments[-1].select(
            "spell", F.element_at("done", -1).alias("carried")
        )
    periods = reduce(DataFrame.union, segments).select(
        F.inline(F.arrays_zip("start", "done"))
    )
    return periods.filter("start IS NOT NULL")


def _build_schedule(
    sources: DataFrame, period: int, total_shares: int, store: Store
) -> DataFrame:
    """Return the ``slot`` assigned to each (source ``number``, ``block``) pair."""

    def repartition_with_sources(periods: DataFrame) -> DataFrame:
        return _with_sources(repartition_for_compute(periods, ["start"]), sources)

    trial_progress = _schedule_period(
        _count_released_per_source(F.col("start"), total_shares), period, total_shares
    )["next"]["block"]
    trials = repartition_with_sources(
        _find_busy_periods(sources, period, total_shares)
    ).withColumn("reached", trial_progress)
    periods = _compute_start_progress(
        store(trials.drop("sources")), sources, period, total_shares, store
    )
    scheduled_blocks = _schedule_period(F.col("done"), period, total_shares)["order"]
    return (
        repartition_with_sources(periods)
        .select(F.inline(scheduled_blocks))
        .select("number", "block", "slot")
    )


def _source_join_key(source_col: str) -> Column:
    """Encode the source as a non-null join key so that joins need no extra shuffle."""
    return null_to_empty(F.concat(F.lit("="), source_col)).alias("origin")


def _assign_bucket_slots(
    bucketed_docs: DataFrame,
    sources: DataFrame,
    schedule: DataFrame,
    length: int,
    block_docs: int,
) -> DataFrame:
    """For each bucket and ``epoch``, return its ``first`` sample index in the source and its ``slots``."""
    docs_in_mix = F.least(
        F.greatest(length - F.col("slot") * block_docs, F.lit(0)), F.lit(block_docs)
    )
    target_counts = schedule.groupBy("number").agg(F.sum(docs_in_mix).alias("wanted"))
    sources = sources.join(target_counts, "number").select(
        _source_join_key("source"), "*"
    )
    bucket_sizes = bucketed_docs.groupBy("origin", "lot").count()
    chunk = F.shiftright("lot", 12)
    buckets = with_running_totals(
        bucket_sizes, ["origin"], ["lot"], chunk, {"end": F.col("count")}
    )

    start = F.col("end") - F.col("count")
    last_epoch = integer_divide(
        F.greatest(F.col("wanted") - start - 1, F.lit(0)), F.col("docs")
    )
    first_index = F.col("first")
    block_bounds = [
        integer_divide(index, block_docs)
        for index in (first_index, first_index + F.col("count") - 1)
    ]
    return (
        lookup_join(buckets, sources, ["origin"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
        .withColumn("first", F.col("epoch") * F.col("docs") + start)
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
        .join(schedule, ["number", "block"])
        .groupBy("origin", "lot", "epoch", "first", "share", "wanted")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    length: int | None = None,
    block_docs: int = 4,
    period: int = PERIOD,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into a mix of ``length`` positions (default: the input row count).

    ``weights`` maps each ``source`` to its relative share of documents. If omitted, a source's
    weight is its size to the power ``1 / temperature``, which downweights the largest sources.
    ``period`` is the number of slots scheduled per row and does not affect the result. Only native
    Spark expressions are used.

    Adds ``target_weight``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot``, ``position``
    and ``in_mix``, overwriting existing columns with those names. Rows where ``in_mix`` is true have
    positions 0 to ``length - 1``. A source with too few documents is repeated, with one output row
    per document and ``epoch``. Surplus documents get positions past the end of the mix, so every
    input row is returned.

    A null source is treated as a regular source. Rows from a source with no weight get nulls and
    are excluded from the mix; the weight of a missing source is redistributed to the others.
    Deadline ties are broken by ascending source. Texts of any length are shuffled once and never
    inspected. Duplicate rows and null ids each get their own position, and empty input returns an
    empty mix.
    """
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("Weights must be finite and not negative.")
    if period < 1:
        raise ValueError("A period must have at least one slot.")
    sources = materialize(_weighted_sources(docs, weights, temperature), "mix-sources")
    sources, total_shares = _quantize_weights(sources)
    length = docs.count() if length is None else length

    # Each source needs enough blocks to cover all its documents and the full length of the mix.
    released_blocks = _count_released_before(
        F.lit(-(-length // block_docs)), F.col("share"), total_shares
    )
    num_blocks = F.greatest(
        integer_divide(F.col("docs") + block_docs - 1, block_docs), released_blocks
    )
    sources = materialize(sources.withColumn("blocks", num_blocks), "mix-shares")
    max_source_docs = sources.agg(F.max("docs")).first()[0] or 0
    doc_hash = F.xxhash64(F.lit(seed), "row.doc_id")
    bucket = F.pmod(doc_hash, F.lit(max_source_docs // BUCKET_DOCS + 1)).alias("lot")
    bucketed_docs = docs.select(F.struct("*").alias("row")).select(
        "row", _source_join_key("row.source"), bucket
    )
    with scratch_tables(docs.sparkSession) as store:
        schedule = store(_build_schedule(sources, period, total_shares, store))
        bucket_slots = materialize(
            _assign_bucket_slots(bucketed_docs, sources, schedule, length, block_docs),
            "mix-lots",
        )

    # This is the only shuffle of full rows. The join reuses the window's partitioning.
    bucket_window = Window.partitionBy("origin", "lot").orderBy(doc_hash, "row.doc_id")
    samples = (
        bucketed_docs.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(bucket_slots.hint("shuffle_merge"), ["origin", "lot"], "left")
        .withColumn("draw", F.col("first") + F.col("place"))
        .filter("epoch IS NULL OR epoch = 0 OR draw < wanted")
    )
    block = integer_divide(F.col("draw"), block_docs)
    share = F.col("share")
    slot = F.col("slots")[block - integer_divide(F.col("first"), block_docs)]
    position = slot * block_docs + F.col("draw") % block_docs
    new_columns = {
        "target_weight": F.coalesce(share / total_shares, F.lit(0.0)),
        "epoch": F.col("epoch"),
        "block": block,
        "release": _release_slot(block, share, total_shares),
        "deadline": _deadline_slot(block, share, total_shares),
        "slot": slot,
        "position": position,
        "in_mix": F.coalesce(position < length, F.lit(False)),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return samples.select(row.alias("row")).select("row.*")
