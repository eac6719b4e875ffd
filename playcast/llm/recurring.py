"""Sorting out the seeds that no later document repeats, which are most, before any of them becomes a row."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playcast.llm.words import mix_hash64

PLACES_PER_BUCKET = 1 << 19

# The seeds are shuffled in so many turns, so that only that share of them is on disk at a time.
NUM_PASSES = 2

_SCHEMA = "doc_id long, at int, seed long, wanted boolean"
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "u8"), ("doc_id", "i8"), ("at", "i4"), ("wanted", "?"), ("is_hot", "?")]
)
_HOT_SEED_THRESHOLD = 64

OccurrenceFinder = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def to_occurrences(
    seeds: np.ndarray, doc_ids: np.ndarray, at: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Seeds with the document and word that they start at, and whether a source is ``wanted`` for them."""
    places = np.zeros(len(seeds), _OCCURRENCE_DTYPE)
    places["seed"], places["doc_id"], places["at"], places["wanted"] = (
        seeds,
        doc_ids,
        at,
        wanted,
    )
    return places


def _group_by_seed(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in the order of their seeds, the first place of each seed and how many it has."""
    places = places.take(np.argsort(places["seed"]))
    first = np.flatnonzero(np.append(True, places["seed"][1:] != places["seed"][:-1]))
    return places, first, np.diff(first, append=len(places))


def _rebatch(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= PLACES_PER_BUCKET:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _partition_occurrences(
    find: OccurrenceFinder, turn: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One value per load and bucket, laid out byte by byte so that it compresses.

    A seed that is hot within one load would swamp its bucket. Its places are dealt by document and all kept, and
    its own bucket gets a single stand-in, which keeps the places that other loads send there.
    """
    for load in _rebatch(
        places.compress(places["seed"] % NUM_PASSES == turn) for places in find(batches)
    ):
        load, first, counts = _group_by_seed(load)
        load["is_hot"] = (counts > _HOT_SEED_THRESHOLD).repeat(counts)
        stand_ins = load.take(first[counts > _HOT_SEED_THRESHOLD])
        stand_ins["at"] = -1
        keys = np.append(
            np.where(load["is_hot"], mix_hash64(load["doc_id"]), load["seed"]),
            stand_ins["seed"],
        )
        bucket = ((keys >> 32) * buckets >> 32).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        raw = (
            np.append(load, stand_ins)
            .take(order)
            .view(np.uint8)
            .reshape(-1, _OCCURRENCE_DTYPE.itemsize)
        )
        numbers, starts = np.unique(bucket[order], return_index=True)
        packed = [
            raw[start:end].T.tobytes() for start, end in pairwise([*starts, len(raw)])
        ]
        yield pa.record_batch({"bucket": numbers, "packed": packed})


def _filter_recurring(bucket: pa.Table) -> pa.Table:
    parts = [
        np.frombuffer(part.as_buffer(), np.uint8)
        .reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        .T
        for part in bucket["packed"]
    ]
    raw = np.concatenate(
        parts,
        out=np.empty((sum(map(len, parts)), _OCCURRENCE_DTYPE.itemsize), np.uint8),
    )
    places, first, counts = _group_by_seed(raw.view(_OCCURRENCE_DTYPE).ravel())

    def of_seed(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        return combine.reduceat(values, first).repeat(counts)

    is_hot = of_seed(np.logical_or, places["is_hot"])
    places["wanted"] &= is_hot | (
        places["doc_id"] > of_seed(np.minimum, places["doc_id"])
    )
    kept = places.compress(
        (is_hot | of_seed(np.logical_or, places["wanted"])) & (places["at"] >= 0)
    )
    seeds = kept["seed"].view(np.int64)
    return pa.table(
        {
            "doc_id": kept["doc_id"],
            "at": kept["at"],
            "seed": seeds,
            "wanted": kept["wanted"],
        }
    )


def find_recurring_occurrences(
    rows: DataFrame, find: OccurrenceFinder, count: int, path: str
) -> DataFrame:
    """Store all places of each seed that is ``wanted`` in one document and held by an earlier one.

    ``find`` turns the rows into about ``count`` places, as ``as_places`` makes them. A very frequent seed is kept
    untested. Any other is no longer ``wanted`` in its first holder.
    """
    buckets = (
        count // (NUM_PASSES * PLACES_PER_BUCKET)
        + rows.sparkSession.sparkContext.defaultParallelism
    )
    for turn in range(NUM_PASSES):
        dealt = rows.mapInArrow(
            partial(_partition_occurrences, find, turn, buckets),
            "bucket int, packed binary",
        )
        kept = (
            dealt.repartitionById(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_filter_recurring, _SCHEMA)
        )
        kept.write.parquet(f"{path}/{turn}")
    return rows.sparkSession.read.schema(_SCHEMA).parquet(
        *(f"{path}/{turn}" for turn in range(NUM_PASSES))
    )
