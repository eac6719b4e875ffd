"""Spark jobs used by ``growth`` to turn open nodes into rows of the node table."""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast.football import YARD_BINS
from playcast.forest.binning import (
    FOLD_BYTE,
    ROWS_PER_CHUNK,
    split_into_chunks,
    unpack_plays,
)
from playcast.forest.model import NODE_SCHEMA
from playcast.forest.splitting import Block, HistogramLayout, Splitter
from playcast.forest.subtrees import NodeTableBuilder, grow_subtrees
from playcast.sources.small import create_small_df

# The splits from the root to a node, each as (feature, first bin that goes right, whether the path goes right).
Path = tuple[tuple[int, int, bool], ...]

_HISTOGRAMS_PER_BATCH = 16
_CHUNKS_PER_BLOCK = 256
_SHAPE_FORMAT = "<2i"


class OpenNode(NamedTuple):
    """A node not yet split or made a leaf. Without bootstrap sampling, all trees with the same path share its plays.

    For the larger of two siblings, ``parent`` holds the pass number and index of the parent's histogram.
    """

    forest: int
    trees: tuple[int, ...]
    plays: int
    path: Path = ()
    parent: tuple[int, int] | None = None

    @property
    def number(self) -> int:
        return reduce(lambda acc, split: 2 * acc + split[2], self.path, 1)

    @property
    def counted_path(self) -> Path:
        """The path whose plays are counted. A larger sibling's histogram is its parent's minus the smaller one's."""
        if self.parent is None:
            return self.path
        *parent_path, (feature, first_right_bin, is_right) = self.path
        return (*parent_path, (feature, first_right_bin, not is_right))


def _adjacent_bin_views(
    counts: np.ndarray, layout: HistogramLayout
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bin, next bin) pairs of histogram views in ascending order, covering the cells that have a next bin."""
    histogram = counts[YARD_BINS:].reshape(
        layout.size, (len(counts) - YARD_BINS) // layout.size
    )
    slab_pairs = pairwise(layout.slabs)
    return [
        (histogram[start : start + width], histogram[next_start : next_start + width])
        for (start, _), (next_start, width) in slab_pairs
    ]


def pack_counts(counts: np.ndarray, layout: HistogramLayout) -> bytes:
    """Serialize a node's counts for shuffle or storage: delta-encode the bins, drop unused high bytes and compress."""
    counts = counts.astype("<i8")
    for current_bin, next_bin in _adjacent_bin_views(counts, layout):
        current_bin -= next_bin
    byte_planes = (
        counts.view(np.uint8)
        .reshape(-1, 8)
        .T[: int(counts.max()).bit_length() // 8 + 1]
    )
    return struct.pack(_SHAPE_FORMAT, *byte_planes.shape) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack_counts(packed: bytes, layout: HistogramLayout) -> np.ndarray:
    """Deserialize counts produced by ``pack_counts``."""
    width, length = struct.unpack_from(_SHAPE_FORMAT, packed)
    byte_planes = np.frombuffer(
        pa.decompress(packed[struct.calcsize(_SHAPE_FORMAT) :], width * length, "zstd"),
        np.uint8,
    )
    counts = np.zeros(length, np.int64)
    for byte_index, plane in enumerate(byte_planes.reshape(width, length)):
        counts += plane.astype(np.int64) << 8 * byte_index
    for current_bin, next_bin in reversed(_adjacent_bin_views(counts, layout)):
        current_bin += next_bin
    return counts


class PassRunner:
    """Runs training passes over packed plays for a set of forests, with at most ``task_plays`` in a task at once."""

    def __init__(
        self, cuts: Sequence[np.ndarray], splitters: Sequence[Splitter], task_plays: int
    ):
        self.cuts = cuts
        self.splitters = splitters
        self.task_plays = task_plays
        self.layout = splitters[0].layout
        self.schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))

    def _may_split(self, node: OpenNode) -> bool:
        return self.splitters[node.forest].settings.may_split(node.number, node.plays)

    def histogram_key(self, node: OpenNode) -> tuple[Path, int, str]:
        """Return a key such that nodes with equal keys have the same histogram, regardless of other settings."""
        splitter = self.splitters[node.forest]
        return node.path, splitter.held_out, splitter.settings.criterion

    def counts_needed(self, node: OpenNode) -> int:
        """Return the length of the node's counts array. A node that cannot be split needs no histogram."""
        return (
            self.splitters[node.forest].counts_per_node
            if self._may_split(node)
            else YARD_BINS
        )

    def count_in_place(
        self,
        packed_df: DataFrame,
        nodes: Sequence[OpenNode],
        previous_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        """Return each node's ``index`` and packed ``counts``: plays per yard bin and, if splittable, its histogram.

        ``previous_dfs`` holds the results of earlier passes. Shuffle size scales with the number of nodes, not
        plays. A ``family`` is a group of sibling nodes whose counts are derived from the same counted path.
        """
        siblings_by_path = defaultdict(list)
        for index, node in enumerate(nodes):
            siblings_by_path[node.forest, node.counted_path].append(index)
        families = list(siblings_by_path.values())
        lengths = [
            max(self.counts_needed(nodes[index]) for index in family)
            for family in families
        ]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for block, find_rows in self._blocks(batches):
                for family_id, (forest, path) in enumerate(siblings_by_path):
                    if len(rows := find_rows(forest, path)):
                        total = totals.setdefault(
                            family_id, np.zeros(lengths[family_id], np.int64)
                        )
                        total[:YARD_BINS] += block.outcomes(rows)
                        if len(total) > YARD_BINS:
                            total[YARD_BINS:] += (
                                self.splitters[forest].histograms(block, [rows]).ravel()
                            )
            for family_ids in batched(totals, _HISTOGRAMS_PER_BATCH):
                counts = [
                    pack_counts(totals[family_id], self.layout)
                    for family_id in family_ids
                ]
                yield pa.record_batch({"family": family_ids, "counts": counts})

        def merge_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            family_id = key[0].as_py()
            path_counts, parent_counts = totals = np.zeros(
                (2, lengths[family_id]), np.int64
            )
            for batch in batches:
                for is_parent, packed_counts in zip(
                    batch["is_parent"].to_pylist(), batch["counts"]
                ):
                    totals[int(is_parent)] += unpack_counts(
                        packed_counts.as_py(), self.layout
                    )[: lengths[family_id]]
            counts = (
                parent_counts - path_counts if nodes[index].parent else path_counts
                for index in families[family_id]
            )
            packed = [pack_counts(node_counts, self.layout) for node_counts in counts]
            yield pa.record_batch({"index": families[family_id], "counts": packed})

        partials_df = packed_df.mapInArrow(
            count_partition, "family bigint, counts binary"
        ).withColumn("is_parent", F.lit(False))
        parent_keys_by_pass = defaultdict(list)
        for family_id, indexes in enumerate(families):
            for pass_number, index in filter(
                None, (nodes[index].parent for index in indexes)
            ):
                parent_keys_by_pass[pass_number].append((family_id, index))
        for pass_number, parent_keys in parent_keys_by_pass.items():
            parent_keys_df = create_small_df(
                packed_df.sparkSession, parent_keys, "family bigint, index bigint"
            )
            parent_counts_df = previous_dfs[pass_number].join(
                F.broadcast(parent_keys_df), "index"
            )
            partials_df = partials_df.unionByName(
                parent_counts_df.selectExpr("family", "counts", "true as is_parent")
            )
        return partials_df.groupBy("family").applyInArrow(
            merge_counts, "index bigint, counts binary"
        )

    def decide(self, histograms_df: DataFrame, nodes: Sequence[OpenNode]) -> DataFrame:
        """Return a split row or a leaf row for every tree at every counted node."""

        def choose_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, packed_counts in zip(
                    batch["index"].to_pylist(), batch["counts"]
                ):
                    node, counts = nodes[index], unpack_counts(
                        packed_counts.as_py(), self.layout
                    )
                    node_id, splits = node.number, [None] * len(node.trees)
                    if self._may_split(node):
                        split_requests = [(0, tree, node_id) for tree in node.trees]
                        histogram = counts[YARD_BINS:].reshape(1, self.layout.size, -1)
                        splits = self.splitters[node.forest].choose(
                            histogram, split_requests
                        )
                    builder = NodeTableBuilder(self.cuts, self.schema)
                    for tree, split in zip(node.trees, splits):
                        if split:
                            builder.add_split(
                                [(node.forest, tree)], node_id, node.plays, split
                            )
                        else:
                            builder.add_leaf(
                                [(node.forest, tree)], node_id, counts[:YARD_BINS]
                            )
                    yield from builder.batches()

        return histograms_df.mapInArrow(choose_splits, NODE_SCHEMA)

    def finish_in_tasks(
        self, packed_df: DataFrame, tasks: Sequence[Sequence[OpenNode]]
    ) -> DataFrame:
        """Train each task's subtrees locally. A play is shuffled to a task once, even if several nodes contain it."""

        def route_to_tasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, find_rows in self._blocks(batches):
                for task_id, nodes in enumerate(tasks):
                    row_mask = np.zeros(len(block.packed), bool)
                    for node in nodes:
                        row_mask[find_rows(node.forest, node.path)] = True
                    if chunks := [
                        block.packed.take(rows, 0).tobytes()
                        for rows in split_into_chunks(np.flatnonzero(row_mask))
                    ]:
                        yield pa.record_batch(
                            {
                                "task": np.full(len(chunks), task_id, np.int32),
                                "packed": chunks,
                            }
                        )

        def train_subtrees(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunks = (chunk.as_py() for batch in batches for chunk in batch["packed"])
            block = Block(
                unpack_plays(chunks, self.layout.packing.play_bytes), self.layout
            )
            find_rows = self._row_finder(block)
            for _, node_group in groupby(tasks[key[0].as_py()], self.histogram_key):
                first, *others = node_group
                trees = [
                    (node.forest, tree)
                    for node in (first, *others)
                    for tree in node.trees
                ]
                builder = NodeTableBuilder(self.cuts, self.schema)
                rows = find_rows(first.forest, first.path)
                yield from grow_subtrees(
                    block, rows, first.number, trees, self.splitters, builder
                )

        routed_df = packed_df.mapInArrow(
            route_to_tasks, "task int, packed binary"
        ).repartitionById(len(tasks), "task")
        return routed_df.groupBy("task").applyInArrow(train_subtrees, NODE_SCHEMA)

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, Callable]]:
        """Split a partition into blocks, each yielded with a function that finds the rows for a forest and path."""
        chunks = (
            chunk
            for batch in batches
            for chunk in batch["packed"].to_numpy(zero_copy_only=False)
        )
        for block_chunks in batched(
            chunks, max(1, min(_CHUNKS_PER_BLOCK, self.task_plays // ROWS_PER_CHUNK))
        ):
            block = Block(
                unpack_plays(block_chunks, self.layout.packing.play_bytes), self.layout
            )
            yield block, self._row_finder(block)

    def _row_finder(self, block: Block) -> Callable[[int, Path], np.ndarray]:
        cache_by_depth = {}

        def find_rows(forest: int, path: Path) -> np.ndarray:
            """Return the path's row indices. Adjacent nodes share a prefix, so the last result per depth is cached."""
            rows = None
            for depth in range(len(path) + 1):
                cached_key, cached_rows = cache_by_depth.get(depth, (None, None))
                if cached_key == (forest, path[:depth]):
                    rows = cached_rows
                elif depth == 0:
                    train_mask = (
                        block.packed[:, FOLD_BYTE] != self.splitters[forest].held_out
                    )
                    rows = np.flatnonzero(train_mask).astype(np.int32)
                else:
                    feature, first_right_bin, is_right = path[depth - 1]
                    rows = rows.compress(
                        block.goes_right(rows, feature, first_right_bin) == is_right
                    )
                cache_by_depth[depth] = (forest, path[:depth]), rows
            return rows

        return find_rows
