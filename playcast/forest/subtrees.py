"""Growing the subtrees of a small node within a single task, and converting nodes to table rows."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playcast.football import MIN_YARDS
from playcast.forest.splitting import Block, Split, Splitter

# (forest ID, tree ID)
TreeKey = tuple[int, int]

# Batch size thresholds: plays in the nodes that are split together, and leaves buffered before a flush.
PLAYS_PER_BATCH = 1 << 17
LEAVES_PER_BATCH = 1 << 11

# Nodes in this size range are copied into their own block, so that work on their subtrees stays in the CPU cache.
GATHERED_PLAYS = range(1 << 14, 1 << 18)


class NodeTableBuilder:
    """Buffers splits and leaves as rows of the node table."""

    def __init__(self, cuts: Sequence[np.ndarray], schema: pa.Schema):
        self.cuts, self.schema = cuts, schema
        self.splits, self.leaves = [], []

    def add_split(
        self, trees: Sequence[TreeKey], node: int, plays: int, split: Split
    ) -> None:
        threshold = self.cuts[split.feature].item(split.first_right - 1)
        self.splits += [
            (
                *tree,
                node,
                plays,
                split.feature,
                threshold,
                split.right_plays,
                split.gain,
            )
            for tree in trees
        ]

    def add_leaf(
        self, trees: Sequence[TreeKey], node: int, outcomes: np.ndarray
    ) -> None:
        self.leaves += [(*tree, node, outcomes) for tree in trees]

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered rows as record batches and clear the buffers."""
        if self.splits:
            yield self._batch(dict(zip(self.schema.names, zip(*self.splits))))
        if self.leaves:
            *ids, outcomes = zip(*self.leaves)
            outcomes = np.array(outcomes)
            leaf, yard_bin = np.nonzero(outcomes > 0)
            offsets = leaf.searchsorted(np.arange(len(outcomes) + 1)).astype(np.int32)
            columns = dict(zip(self.schema.names, ids), plays=outcomes.sum(axis=1))
            columns["yards"] = pa.ListArray.from_arrays(
                offsets, (yard_bin + MIN_YARDS).astype(np.int8)
            )
            columns["counts"] = pa.ListArray.from_arrays(
                offsets, outcomes[leaf, yard_bin]
            )
            yield self._batch(columns)
        self.splits, self.leaves = [], []

    def _batch(self, columns: dict) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["node"]), field.type)
            for field in self.schema
        }
        return pa.record_batch(null_columns | columns, schema=self.schema)


class _Node(NamedTuple):
    number: int
    trees: Sequence[TreeKey]
    rows: np.ndarray


def _group_trees_by_split(
    nodes: Sequence[_Node],
    histograms: Sequence[np.ndarray],
    splitters: Sequence[Splitter],
) -> dict[tuple[int, Split | None], list[TreeKey]]:
    """Group trees by node index and the split selected at that node (None if there is no split)."""
    by_forest = defaultdict(lambda: defaultdict(list))
    for index, node in enumerate(nodes):
        for forest, tree in node.trees:
            by_forest[forest][index].append(tree)
    trees_by_split = defaultdict(list)
    for forest, trees_by_node in by_forest.items():
        indices = list(trees_by_node)
        requests = [
            (pos, tree, nodes[index].number)
            for pos, index in enumerate(indices)
            for tree in trees_by_node[index]
        ]
        splits = splitters[forest].choose(
            np.stack([histograms[index] for index in indices]), requests
        )
        for (pos, tree, _), split in zip(requests, splits):
            trees_by_split[indices[pos], split].append((forest, tree))
    return trees_by_split


def _pop_next_nodes(
    pending: list[tuple[_Node, np.ndarray]], max_nodes: int
) -> list[tuple[_Node, np.ndarray]]:
    """Pop the next batch of nodes from the stack.

    Large nodes are processed one at a time, depth first, so that the trees do not each hold a list of all rows.
    """
    batch, num_plays = [], 0
    while pending and len(batch) < max_nodes and num_plays < PLAYS_PER_BATCH:
        batch.append(pending.pop())
        num_plays += len(batch[-1][0].rows)
    return batch[::-1]


def grow_subtrees(
    block: Block,
    rows: np.ndarray,
    root: int,
    trees: Sequence[TreeKey],
    splitters: Sequence[Splitter],
    out: NodeTableBuilder,
) -> Iterator[pa.RecordBatch]:
    """Grow the given trees from node ``root``, which holds the given rows of the block, down to their leaves.

    Their forests must have the same fold and criterion. Trees share computation as long as they select the same
    splits. Only the smaller child's histogram is computed directly; its sibling's is subtracted from the parent's.
    """
    histogram_builder = splitters[trees[0][0]]

    def resolve_node(
        block: Block, node_id: int, trees: Sequence[TreeKey], rows: np.ndarray
    ) -> list[_Node]:
        active_trees, finished_trees = [], []
        for tree in trees:
            (
                active_trees
                if splitters[tree[0]].settings.may_split(node_id, len(rows))
                else finished_trees
            ).append(tree)
        if finished_trees:
            out.add_leaf(finished_trees, node_id, block.outcomes(rows))
        return [_Node(node_id, active_trees, rows)] if active_trees else []

    def grow(
        block: Block, pending: list[tuple[_Node, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        while pending:
            if (
                len(pending[-1][0].rows) in GATHERED_PLAYS
                and len(block.packed) >= GATHERED_PLAYS.stop
            ):
                node, histogram = pending.pop()
                yield from grow(
                    block.gathered(node.rows),
                    [(node._replace(rows=np.arange(len(node.rows))), histogram)],
                )
            else:
                pending += split_nodes(
                    block,
                    *zip(*_pop_next_nodes(pending, histogram_builder.nodes_at_once)),
                )
            if len(out.leaves) >= LEAVES_PER_BATCH:
                yield from out.batches()

    def split_nodes(
        block: Block, nodes: Sequence[_Node], histograms: Sequence[np.ndarray]
    ) -> Iterator[tuple]:
        expansions = []
        for (index, split), group in _group_trees_by_split(
            nodes, histograms, splitters
        ).items():
            node_id, _, rows = nodes[index]
            if not split:
                out.add_leaf(group, node_id, block.outcomes(rows))
                continue
            out.add_split(group, node_id, len(rows), split)
            goes_right = block.goes_right(rows, split.feature, split.first_right)
            left = rows.compress(~goes_right)
            right = rows.compress(goes_right)
            if children := resolve_node(block, 2 * node_id, group, left) + resolve_node(
                block, 2 * node_id + 1, group, right
            ):
                expansions.append(
                    (histograms[index], min(right, left, key=len), children)
                )
        smaller_hists = histogram_builder.histograms(
            block, [smaller for _, smaller, _ in expansions]
        )
        for (parent_hist, smaller, children), smaller_hist in zip(
            expansions, smaller_hists
        ):
            yield from (
                (
                    child,
                    (
                        smaller_hist
                        if child.rows is smaller
                        else parent_hist - smaller_hist
                    ),
                )
                for child in children
            )

    if len(rows) < GATHERED_PLAYS.stop:
        block, rows = block.gathered(rows), np.arange(len(rows))
    for root_node in resolve_node(block, root, trees, rows):
        yield from grow(
            block, [(root_node, histogram_builder.histograms(block, [rows])[0])]
        )
    yield from out.batches()
