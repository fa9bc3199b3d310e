"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. The mixture is a sequence of slots,
each holding one block. For a source with share `w`, zero-based block `j` is released at slot
`floor(j / w)` and is due before slot `ceil((j + 1) / w)`. Each slot takes the released block with
the earliest deadline, so every source stays less than one block from its target share.

With integer weights the schedule is periodic, so at most one period is computed and each
document's slots are derived from its rank. Ranks are computed in slices, so a source that
dominates the corpus is still distributed across many tasks.

Sources with equal weights have the same release times and deadlines, so they are grouped into a
*tier* and scheduled round-robin. The schedule depends only on the tiers, so the sources can stay
in a DataFrame regardless of their cardinality.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, bround, col, desc, expr, lit, struct

from rillwork.functions.sql import quoted
from rillwork.llm.batches import arrow_schema
from rillwork.llm.documents import restored
from rillwork.operators.joins import lookup_join
from rillwork.operators.ordered import with_running_aggregates, total
from rillwork.operators.rows import aggregate, derive, null_safe_join
from rillwork.storage import materialize

MAX_PERIOD = 1_000_000
MAX_BROADCAST_SLOTS = 250_000
# Weights at or above this value have a rounding error of at most 0.5%.
MIN_TEMPERED_WEIGHT = 100

_AT_ONCE = 2**16
_RUN = "slot long, length long, tier long, member long, block long, release long, deadline long"


@dataclass(frozen=True)
class Mixture:
    """Integer weights by source. Unlisted sources are pooled into one with weight `others`.

    `weights` may also be a DataFrame of any size, with one (`source`, `weight`) row per source.
    In that case, unlisted sources are excluded.
    """

    weights: Mapping[str | None, int] | DataFrame
    others: int = 0

    def __post_init__(self):
        if isinstance(self.weights, DataFrame):
            if self.others:
                raise ValueError("weights must be a mapping if `others` is given")
            if not self.weights.where(
                "weight < 0 OR weight != floor(weight)"
            ).isEmpty():
                raise ValueError("weights must be whole numbers, and not negative")
            return
        weights = [*self.weights.values(), self.others]
        if any(weight < 0 or weight != int(weight) for weight in weights):
            raise ValueError("weights must be whole numbers, and not negative")
        if sum(weights) > MAX_PERIOD:
            raise ValueError(f"weights must add up to at most {MAX_PERIOD}")

    @classmethod
    def tempered(
        cls,
        docs: DataFrame,
        exponent: float = 0.5,
        parts: int = 10_000,
        max_listed: int | None = None,
    ) -> Mixture:
        """Build a mixture that weights each source by its row count raised to `exponent`.

        By default, every source gets its own weight in a DataFrame. The weights sum to about
        `parts`, and are scaled up if needed so that the smallest reaches `MIN_TEMPERED_WEIGHT`.

        Set `max_listed` to pool small sources. The largest `max_listed` sources are listed in a
        mapping and the rest share one weight, for a total of about `parts`.
        """
        sizes = docs.groupBy(col("source").cast("string").alias("source")).count()
        if max_listed is None:
            return cls(_tempered_weights(materialize(sizes), exponent, parts))
        top_sources = dict(sizes.orderBy(desc("count"), "source").take(max_listed))
        counts = [*top_sources.values(), docs.count() - sum(top_sources.values())]
        normalizer = sum(count**exponent for count in counts if count)
        *weights, others = [
            n and max(1, round(parts * n**exponent / normalizer)) for n in counts
        ]
        return cls(dict(zip(top_sources, weights, strict=True)), others)


def _tempered_weights(sizes: DataFrame, exponent: float, parts: int) -> DataFrame:
    # Safe to collect: n rows produce fewer than sqrt(2n) distinct source sizes.
    size_histogram = aggregate(sizes, ["count"], n_sources="count(*)").collect()
    normalizer = (
        math.fsum(n_sources * size**exponent for size, n_sources in size_histogram) or 1
    )
    min_raw_weight = min((size**exponent for size, _ in size_histogram), default=1)
    scale = max(parts / normalizer, MIN_TEMPERED_WEIGHT / min_raw_weight)
    weight = bround(F.pow("count", lit(float(exponent))) * scale).cast("bigint")
    return sizes.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class WeightTier:
    """A group of `n_members` sources with equal weight.

    `last` identifies the final block needed to schedule each of their rows at least once.
    """

    weight: int
    n_members: int = 1
    last: tuple[int, int] = (0, 0)  # (block index within the source, member index)


def fair_schedule_runs(tiers: Mapping[int, WeightTier]) -> Iterator[tuple[int, ...]]:
    """Yield one period of the schedule, run-length encoded.

    A run is a range of slots assigned to consecutive members of a tier for the same block index.
    Each is a tuple of (first slot, length, tier, first member, block, release, deadline).
    """
    period = _period(tiers)
    pending = [(0, tier_id, 0) for tier_id in sorted(tiers)]
    released: list[tuple[int, int, int, int, int]] = []
    slot = 0
    while slot < period:
        while pending and pending[0][0] <= slot:
            release, tier_id, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * period // tiers[tier_id].weight)
            heapq.heappush(released, (deadline, tier_id, block, 0, release))
        deadline, tier_id, block, member, release = heapq.heappop(released)
        remaining = tiers[tier_id].n_members - member
        length = min(remaining, (pending[0][0] if pending else period) - slot, _AT_ONCE)
        yield slot, length, tier_id, member, block, release, deadline
        slot += length
        if length < remaining:
            heapq.heappush(
                released, (deadline, tier_id, block, member + length, release)
            )
        else:
            heapq.heappush(
                pending,
                ((block + 1) * period // tiers[tier_id].weight, tier_id, block + 1),
            )


def fair_schedule_period(weights: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Return (source, block, release, deadline) for each of the `sum(weights)` slots."""
    tiers = {
        source: WeightTier(weight) for source, weight in enumerate(weights) if weight
    }
    return [
        (source, *block_timing)
        for _, _, source, _, *block_timing in fair_schedule_runs(tiers)
    ]


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = 8,
    n_slots: int | None = None,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave `docs` by source weight, adding each row's zero-based start `position`.

    Weights, blocks and positions are measured in rows, or in the units of the `size` column (such
    as tokens) if given. Each row counts as at least one unit. A row that overflows its block
    continues in the next block of the same source.

    Also adds the `slot`, `release` and `deadline` of the row's block, the row's `epoch` and its
    source's `target_share`. An exhausted source restarts in a new epoch. The mixture ends after
    `n_slots` blocks, or by default once every row has been scheduled at least once.

    A null source is treated as a regular source. Sources with weight 0 are excluded, and the
    weight of an empty source is redistributed proportionally. Deadline ties are broken by the
    order of the weights mapping or, for a DataFrame, by descending weight and size, then by name.
    Text is never read, so null, empty and long texts are handled identically. Duplicate rows and
    rows with null IDs are each scheduled separately. Existing columns with the same names as the
    added ones are overwritten, and empty input produces an empty result.
    """
    units_expr = f"greatest(bigint(row.{quoted(size)}), 1L)" if size else "1L"
    keyed = docs.select(expr("string(source) AS source"), struct("*").alias("row"))
    keyed = derive(keyed, units=units_expr, draw=f"xxhash64({int(seed)}, row.doc_id)")
    sizes = aggregate(keyed, ["source"], n_units="sum(units)")
    assign_tiers = (
        _assign_tiers_from_table
        if isinstance(mixture.weights, DataFrame)
        else _assign_tiers_from_mapping
    )
    source_tiers = materialize(assign_tiers(sizes, mixture))

    last_block_expr = f"max(struct((n_units - 1) div {block_size}, member))"
    tier_rows = aggregate(
        source_tiers,
        ["tier", "weight"],
        n_members="max(member) + 1",
        last=last_block_expr,
    ).collect()
    divisor = math.gcd(*(row.weight for row in tier_rows)) or 1
    tiers = {
        row.tier: WeightTier(row.weight // divisor, row.n_members, tuple(row.last))
        for row in tier_rows
    }
    period = _period(tiers) or 1
    if n_slots is None:
        n_slots = _min_slots_required(tiers)

    # Generate rows for every block released within `n_slots`. The last one may not get a slot.
    n_released_expr = (
        f"(CAST(weight AS decimal(19)) * {n_slots} + {period - 1}) div {period}"
    )
    source_tiers = derive(source_tiers, weight=f"weight div {divisor}")
    tiered = lookup_join(
        keyed, source_tiers, ["source"], "inner", spread_by="draw"
    ).drop("source")
    ranked = with_running_aggregates(
        tiered, ["tier", "member"], ["draw"], end=total("units")
    )
    occurrences = (
        derive(ranked, n_turns=f"{n_released_expr} * {block_size}")
        .where("end - units < n_turns")
        .selectExpr(
            "*", "posexplode(sequence(end - units, n_turns - 1, n_units)) (epoch, turn)"
        )
    )
    scheduled = derive(
        occurrences,
        block=f"turn div {block_size} % weight",
        start=f"turn div {block_size} div weight * {period}",
    ).join(
        _build_schedule(docs.sparkSession, tiers, n_slots), ["tier", "member", "block"]
    )
    return restored(
        scheduled.where(f"start + slot < {n_slots}"),
        docs,
        position=f"(start + slot) * {block_size} + turn % {block_size}",
        slot="start + slot",
        release="start + release",
        deadline="start + deadline",
        epoch="epoch",
        target_share=f"try_divide(weight, {period})",
    )


def _assign_tiers_from_mapping(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `weight`, `tier` and `member`, with one tier per listed source and one for the rest."""
    names = list(mixture.weights)
    weights = [int(weight) for weight in mixture.weights.values()]
    ddl = "source string, weight bigint, tier bigint"
    columns = {"source": names, "weight": weights, "tier": range(len(names))}
    weights_df = sizes.sparkSession.createDataFrame(
        pa.table(columns, arrow_schema(ddl)), ddl
    )
    source_tiers = derive(
        null_safe_join(sizes, broadcast(weights_df), ["source"], "left"),
        weight=f"coalesce(weight, {int(mixture.others)})",
        tier=f"coalesce(tier, {len(names)})",
        member="0L",
    ).where("weight > 0")
    tier_sizes = aggregate(source_tiers, ["tier"], n_units="sum(n_units)")
    return source_tiers.drop("n_units").join(broadcast(tier_sizes), "tier")


def _assign_tiers_from_table(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `weight`, `tier` and `member`, with one tier per weight and its sources numbered."""
    weights = mixture.weights.selectExpr(
        "string(source) AS source", "bigint(weight) AS weight"
    )
    weighted = materialize(
        null_safe_join(sizes, weights.where("weight > 0"), ["source"], "inner")
    )
    order_by = ["-n_units", "int(source IS NOT NULL)", "coalesce(source, '')"]
    numbered = with_running_aggregates(weighted, ["weight"], order_by, member=total())
    return derive(numbered, tier="-weight", member="member - 1")


def _period(tiers: Mapping[int, WeightTier]) -> int:
    return sum(tier.weight * tier.n_members for tier in tiers.values())


def _min_slots_required(tiers: Mapping[int, WeightTier]) -> int:
    """Return the minimum number of slots needed to schedule every tier's last block."""
    period, end_slots = _period(tiers), []
    for slot, length, tier_id, member, block, *_ in fair_schedule_runs(tiers):
        last_block, last_member = tiers[tier_id].last
        n_periods, target_block = divmod(last_block, tiers[tier_id].weight)
        if block == target_block and member <= last_member < member + length:
            end_slots.append(n_periods * period + slot + last_member - member + 1)
            if len(end_slots) == len(tiers):
                break
    return max(end_slots, default=0)


def _build_schedule(
    spark: SparkSession, tiers: Mapping[int, WeightTier], n_slots: int
) -> DataFrame:
    """Build one row per slot of the first period, as needed for `n_slots`. Broadcast if small."""
    schema = arrow_schema(_RUN)

    def generate_batches(_) -> Iterator[pa.RecordBatch]:
        for runs in batched(
            takewhile(lambda run: run[0] < n_slots, fair_schedule_runs(tiers)), _AT_ONCE
        ):
            yield pa.record_batch(list(zip(*runs, strict=True)), schema)

    runs = spark.range(1, numPartitions=1).mapInArrow(generate_batches, _RUN)
    can_broadcast = min(n_slots, _period(tiers)) <= MAX_BROADCAST_SLOTS
    exploded = derive(
        runs if can_broadcast else runs.repartition("slot"),
        i="explode(sequence(0, length - 1))",
    )
    slots = derive(exploded, slot="slot + i", member="member + i").drop("length", "i")
    return broadcast(slots) if can_broadcast else slots.hint("merge")
