"""Mix data sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are concatenated in a seeded random order and split into fixed-size blocks. Block ``j``
of a source with share ``w`` is released at slot ``floor(j / w)`` and is due before ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. No deadline is missed, so after any number
``t`` of slots, every source is less than one block away from ``w * t``.

With integer weights the schedule is periodic. A single period is computed from the weights alone (in parallel if
it is long), and each block's slot is derived from it arithmetically, avoiding a sequential pass over the blocks.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_for_join,
    text_or_empty,
)
from playcast.llm.ordering import with_running_total
from playcast.sources.folders import materialize
from playcast.sources.small import to_record_batch, collect_at_most, create_small_df

BLOCK_SIZE = 8192
PERIOD = 20_000

_SCHEDULE_SCHEMA = "slot long, number int, turn long, release long, deadline long"
_SLOTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Mixture:
    """A mixture of ``periods`` schedule periods, in each of which a source gets as many blocks as its weight.

    Sizes are in code points. Each source is used for at most ``epochs`` epochs, after which its slots stay empty.
    The ``None`` key represents documents with a null source.
    """

    weights: Mapping[str | None, int]
    periods: int
    block_size: int = BLOCK_SIZE
    epochs: int = 1

    def __post_init__(self):
        if min(self.periods, self.block_size, self.epochs, *self.weights.values()) < 1:
            raise ValueError(
                "Weights, periods, block size and epochs must be at least 1"
            )

    @classmethod
    def of_shares(
        cls,
        shares: Mapping[str | None, float],
        size: int,
        block_size: int = BLOCK_SIZE,
        epochs: int = 1,
    ) -> "Mixture":
        """Build a mixture with the fewest periods that fit ``size`` code points, rounding shares to ``1 / PERIOD``."""
        total = sum(shares.values())
        scaled_shares = {
            source: max(round(PERIOD * share / total), 1)
            for source, share in shares.items()
            if share > 0
        }
        divisor = math.gcd(*scaled_shares.values())
        weights = {
            source: scaled // divisor for source, scaled in scaled_shares.items()
        }
        return cls(
            weights,
            math.ceil(size / block_size / sum(weights.values())),
            block_size,
            epochs,
        )


@dataclass(frozen=True)
class TemperedWeighting:
    """A weighting strategy that downsamples large sources so they do not dominate, and never repeats data.

    Sources up to the mean size are weighted by their size. Above the mean, the weight grows as size to the power
    ``exponent``. Each weight is the source's exact block count, however large. Having more than ``period`` sources
    raises an error.
    """

    exponent: float = 0.5
    block_size: int = BLOCK_SIZE
    period: int = PERIOD

    def mixture(self, sizes_df: DataFrame) -> Mixture:
        source_sizes = dict(
            collect_at_most(
                sizes_df.groupBy("source").agg(F.sum("size")), self.period, "sources"
            )
        )
        mean_size = sum(source_sizes.values()) / max(len(source_sizes), 1)
        block_counts = {
            source: math.ceil(
                min(size, mean_size * (size / mean_size) ** self.exponent)
                / self.block_size
            )
            for source, size in source_sizes.items()
        }
        return Mixture(block_counts, 1, self.block_size)


def _find_idle_slots(
    weights: Sequence[int], block_limits: Sequence[int], slots: range
) -> list[int]:
    """Return the slots left idle when sources are capped at ``block_limits``. Assumes no earlier slot is idle."""
    period, idle_slots = sum(weights), []
    for start in slots[::_SLOTS_AT_ONCE]:
        end = min(start + _SLOTS_AT_ONCE, slots.stop)
        releases = np.zeros(end - start, np.int64)
        for weight, limit in zip(weights, block_limits):
            first, last = (
                min(-(-weight * bound // period), limit) for bound in (start, end)
            )
            releases[0] += first
            if first < last:
                releases[
                    (first * period - start * weight + np.arange(last - first) * period)
                    // weight
                ] += 1
        idle_counts = np.maximum.accumulate(
            np.append(len(idle_slots), np.arange(start, end) + 1 - releases.cumsum())
        )
        idle_slots += (start + np.flatnonzero(np.diff(idle_counts))).tolist()
    return idle_slots


def _schedule_earliest_deadline(
    weights: Sequence[int], block_counts: Sequence[int], slots: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Assign slots earliest-deadline-first, given the ``block_counts`` already scheduled for each source."""
    period = sum(weights)
    pending = sorted(
        (block * period // weights[source], source, block)
        for source, block in enumerate(block_counts)
    )
    released = []
    for slot in slots:
        while pending and pending[0][0] <= slot:
            release, source, block = heapq.heappop(pending)
            deadline = ((block + 1) * period - 1) // weights[source] + 1
            heapq.heappush(released, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
        yield slot, source, block, release, deadline


def schedule_period(
    weights: Sequence[int], start: int = 0, end: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield ``(slot, source index, block index, release, deadline)`` for each slot of one period.

    Deadline ties go to the lower source index. Any slot range ``[start, end)`` can be computed independently: all
    blocks due by ``start`` have already been scheduled, and the few slots they left idle went to the next blocks.
    """
    period = sum(weights)
    block_counts = [weight * start // period for weight in weights]
    oldest_release = min(
        (block * period // weight for block, weight in zip(block_counts, weights)),
        default=0,
    )
    for _, source, *_ in list(
        _schedule_earliest_deadline(
            weights,
            block_counts,
            _find_idle_slots(weights, block_counts, range(oldest_release, start)),
        )
    ):
        block_counts[source] += 1
    return _schedule_earliest_deadline(weights, block_counts, range(period)[start:end])


def _build_schedule_table(spark: SparkSession, weights: Sequence[int]) -> DataFrame:
    """Return ``schedule_period`` as a DataFrame. Long periods are split into one slot range per core."""
    period = sum(weights)
    if period <= PERIOD:
        return F.broadcast(
            create_small_df(spark, schedule_period(weights), _SCHEDULE_SCHEMA)
        )
    schema = StructType.fromDDL(_SCHEDULE_SCHEMA)
    slots_per_task = max(period // spark.sparkContext.defaultParallelism + 1, PERIOD)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                for rows in batched(
                    schedule_period(weights, start, start + slots_per_task), PERIOD
                ):
                    yield to_record_batch(rows, schema)

    return materialize_for_join(
        spark.range(
            0, period, slots_per_task, math.ceil(period / slots_per_task)
        ).mapInArrow(schedule_partition, schema)
    )


def _schedule_documents(sizes_df: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    spark = sizes_df.sparkSession
    names = sorted(mixture.weights, key=lambda name: (name is not None, name))
    weights = [mixture.weights[name] for name in names]
    sources_df = create_small_df(
        spark,
        zip(names, range(len(names)), weights),
        "name string, number int, weight long",
    )
    block_size = f"{mixture.block_size}L"
    period = sum(weights)

    offsets_df = with_running_total(sizes_df, "source", F.col("size"), seed)
    weighted_df = offsets_df.join(
        F.broadcast(sources_df), F.expr("source <=> name"), "left"
    )
    last_epoch_expr = f"(coalesce(weight, 0) * {mixture.periods} * {block_size} - 1 - before) div total"
    epoch_expr = f"explode(sequence(0, least(greatest({last_epoch_expr}, 0), {mixture.epochs - 1}))) as epoch"
    pieces_df = (
        weighted_df.selectExpr("*", epoch_expr)
        .selectExpr("*", "epoch * total + before as first")
        .selectExpr(
            "*",
            f"explode(sequence(first div {block_size}, (first + size - 1) div {block_size})) as block",
        )
    )
    pieces_df = pieces_df.selectExpr(
        "*",
        "block % weight as turn",
        f"block div weight * {period} as period_start",
        f"greatest(first, block * {block_size}) as piece_start",
    )
    return pieces_df.join(
        _build_schedule_table(spark, weights), ["number", "turn"], "left"
    ).selectExpr(
        "doc_id",
        "source",
        f"coalesce(try_divide(weight, {period}), 0d) as target_weight",
        "int(epoch) as epoch",
        "piece_start - first as start",
        f"least(first + size, (block + 1) * {block_size}) - piece_start as length",
        "block",
        "period_start + release as release",
        "period_start + deadline as deadline",
        "period_start + slot as slot",
        f"(period_start + slot) * {block_size} + piece_start % {block_size} as position",
        f"coalesce(block < weight * {mixture.periods}, false) as selected",
    )


def mix_sources(
    docs: DataFrame,
    target: Mixture | TemperedWeighting = TemperedWeighting(),
    seed: int = 0,
) -> DataFrame:
    """Schedule documents by ``source``, returning one row per document piece (the part within a single block).

    A document's size is its length in code points plus one for an end marker, so null and empty texts are also
    scheduled. A piece spans ``length`` code points from ``start``. It belongs to a ``block`` of its source, which has
    a ``release``, a ``deadline`` and a ``slot``, and it begins at ``position`` in the mixed stream. Every document
    appears once with ``epoch`` 0. Pieces past the end of the mixture are not ``selected``, and sources without a
    weight get no slots.

    Rows with a null id are dropped, duplicate ids are deduplicated, and extra columns are ignored. An empty corpus
    returns no rows.
    """
    size_col = (F.length(text_or_empty()).cast("long") + 1).alias("size")
    sizes_df = materialize(
        deduplicate_by_doc_id(docs).select(
            "doc_id", F.col("source").cast("string"), size_col
        )
    )
    return _schedule_documents(
        sizes_df,
        target if isinstance(target, Mixture) else target.mixture(sizes_df),
        seed,
    )


def select_mixed_documents(
    docs: DataFrame,
    target: Mixture | TemperedWeighting = TemperedWeighting(),
    seed: int = 0,
) -> DataFrame:
    """Return the full rows of documents that start within the mixture, once per epoch, in stream order."""
    starts_df = materialize_for_join(
        mix_sources(docs, target, seed)
        .filter("selected and start = 0")
        .select("doc_id", "position")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = (
        starts_df.agg(F.max("position")).first()[0] or 0
    ) // num_partitions + 1
    selected_df = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(starts_df, "doc_id")
    )
    # Equal-width position ranges hold equal amounts of text, so no sampling pass is needed to find range bounds.
    partitioned_df = selected_df.repartitionById(
        num_partitions, F.expr(f"int(position div {partition_size}L)")
    )
    return partitioned_df.sortWithinPartitions("position").select("row.*")
