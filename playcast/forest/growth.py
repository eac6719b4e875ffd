"""Train multiple forests in shared passes over a partitioned table, based on PLANET (Panda et al., VLDB 2009).

Roots, and all nodes too large for one task, are split level by level without shuffling any plays: each
partition computes partial histograms, a shuffle sums them per node, and only the chosen splits are collected.
Once a node's plays fit in a task and are cheaper to shuffle than its descendants' histograms, they are
shuffled to a task that trains its subtrees locally. Both strategies use every play and produce the same
trees, so the resource limits only affect what is shuffled.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, count

import numpy as np
from pyspark.sql import DataFrame

from playcast.forest.binning import find_bin_thresholds, pack_plays
from playcast.forest.model import ForestSpec, read_nodes
from playcast.forest.passes import OpenNode, PassRunner
from playcast.forest.splitting import MAX_BLOCK_PLAYS, SPLITTERS, HistogramLayout
from playcast.operators.matrix import TrainingMatrix
from playcast.session import dropping_used_shuffles
from playcast.sources.folders import cached, materialize, scratch_folder

# Per-task memory limits for packed plays and for one pass's histograms. Trees diverge at every level, and a play is
# shuffled once per distinct path, so the closer to the root a node fits in a task, the fewer copies are shuffled.
TASK_PLAY_BYTES = 256 << 20
TASK_HISTOGRAM_BYTES = 256 << 20

# Maximum number of levels, summed over all its trees, that a task at the play limit may train.
LEVELS_PER_TASK = 640

# Per-pass limits on the work sent to local training tasks. These bound the shuffle files on disk at any time.
PASS_BYTES_PER_CORE = 512 << 20
PASS_SUBTREES = 20_000

log = logging.getLogger(__name__)


def train_forests(
    matrix: TrainingMatrix,
    specs: Sequence[ForestSpec],
    path: str,
    task_bytes: int = TASK_PLAY_BYTES,
) -> DataFrame:
    """Train one forest per spec, numbered from 0, and write their node table to a new folder."""
    spark = matrix.plays.sparkSession
    outcome_counts = [matrix.outcomes_outside(spec.held_out) for spec in specs]
    if len({spec.settings.max_bins for spec in specs}) != 1:
        raise ValueError("Forests that grow together must have the same max_bins")
    cuts = find_bin_thresholds(matrix, specs[0].settings.max_bins)
    layout = HistogramLayout(cuts)
    splitters = [
        SPLITTERS[spec.settings.criterion](spec, counts, layout)
        for spec, counts in zip(specs, outcome_counts)
    ]
    max_task_plays = min(
        MAX_BLOCK_PLAYS, max(1, task_bytes // layout.packing.play_bytes)
    )
    runner = PassRunner(cuts, splitters, max_task_plays)
    limits = _ResourceLimits(matrix, runner)

    distributed_nodes = [
        OpenNode(
            forest, tuple(range(spec.settings.trees)), int(outcome_counts[forest].sum())
        )
        for forest, spec in enumerate(specs)
    ]
    local_nodes = []
    histogram_dfs = []
    output_paths = (f"{path}/pass-{pass_number}" for pass_number in count())
    with (
        cached(pack_plays(matrix, cuts)) as packed_df,
        scratch_folder(spark, "histograms") as scratch_dir,
        dropping_used_shuffles(spark),
    ):
        while distributed_nodes:
            num_nodes, pass_number = limits.nodes_in_pass(distributed_nodes), len(
                histogram_dfs
            )
            nodes, distributed_nodes = (
                distributed_nodes[:num_nodes],
                distributed_nodes[num_nodes:],
            )
            log.debug(
                "Counting %d nodes in %d tasks", len(nodes), limits.counting_tasks
            )
            counts_df = runner.count_in_place(
                packed_df.coalesce(limits.counting_tasks), nodes, histogram_dfs
            )
            histogram_dfs.append(materialize(counts_df, f"{scratch_dir}/{pass_number}"))
            decided_df = materialize(
                runner.decide(histogram_dfs[pass_number], nodes), next(output_paths)
            )
            for child in _children(nodes, decided_df, cuts, pass_number):
                (
                    local_nodes if limits.is_worth_moving(child) else distributed_nodes
                ).append(child)
            if limits.can_move_at_once(distributed_nodes):
                local_nodes, distributed_nodes = local_nodes + distributed_nodes, []
        for tasks, max_shuffled_plays in limits.in_waves(local_nodes):
            log.debug(
                "Sending at most %d plays to %d tasks", max_shuffled_plays, len(tasks)
            )
            runner.finish_in_tasks(packed_df, tasks).write.parquet(next(output_paths))
    return read_nodes(spark, path)


class _ResourceLimits:
    """Task and pass size limits, and the cost model for shuffling a node's plays versus its histograms."""

    def __init__(self, matrix: TrainingMatrix, runner: PassRunner):
        self.passes = runner
        self.task_plays = runner.task_plays
        self.cores = matrix.plays.sparkSession.sparkContext.defaultParallelism
        self.plays = int(matrix.outcomes.sum())
        self.play_bytes = runner.layout.packing.play_bytes
        self.pass_bytes = self.cores * PASS_BYTES_PER_CORE
        # Each counting task shuffles one histogram per node, so use more than a few only if there is enough data.
        # Input per task is also capped at the histogram limit, so large tables get many short tasks on any cluster.
        base_task_count = min(self.cores, max(8, 4 * self.plays // self.task_plays))
        self.counting_tasks = max(
            base_task_count,
            math.ceil(self.plays * self.play_bytes / TASK_HISTOGRAM_BYTES),
        )

    def nodes_in_pass(self, nodes: Sequence[OpenNode]) -> int:
        """Return how many leading nodes fit in a task's histogram budget. Siblings share one histogram."""
        bytes_by_family, total_bytes = {}, 0
        for index, node in enumerate(nodes):
            family_key = node.forest, node.counted_path
            if (
                family_key not in bytes_by_family
                and total_bytes >= TASK_HISTOGRAM_BYTES
            ):
                return index
            previous_bytes = bytes_by_family.get(family_key, 0)
            bytes_by_family[family_key] = max(
                previous_bytes, 8 * self.passes.counts_needed(node)
            )
            total_bytes += bytes_by_family[family_key] - previous_bytes
        return len(nodes)

    def _tree_work(self, node: OpenNode) -> int:
        return node.plays * (
            1 + self.passes.splitters[node.forest].settings.max_depth - len(node.path)
        )

    def _tree_duration(self, node: OpenNode) -> float:
        """Estimate the runtime per tree, discounted because trees that start from the same node share some work."""
        return self._tree_work(node) / len(node.trees) ** 0.1

    def _duration(self, task: Sequence[OpenNode]) -> float:
        return sum(self._tree_duration(node) * len(node.trees) for node in task)

    def _bytes_if_moved(self, node: OpenNode) -> float:
        num_copies = math.ceil(
            self._tree_work(node)
            * len(node.trees)
            / (self.task_plays * LEVELS_PER_TASK)
        )
        return (
            node.plays * self.play_bytes * num_copies
            if node.plays <= self.task_plays
            else math.inf
        )

    def is_worth_moving(self, node: OpenNode) -> bool:
        """Return whether shuffling the node's plays costs no more than shuffling its subtrees' histograms.

        The estimate is divided by 4 because only one of each sibling pair is counted, and histograms compress
        to half their size or less.
        """
        splitter = self.passes.splitters[node.forest]
        max_splits = len(node.trees) * (
            2 ** (splitter.settings.max_depth - len(node.path)) - 1
        )
        return (
            self._bytes_if_moved(node)
            <= max_splits * self.counting_tasks * 8 * splitter.counts_per_node / 4
        )

    def can_move_at_once(self, nodes: Sequence[OpenNode]) -> bool:
        """Return whether all the nodes' plays can be shuffled in one pass, which is cheaper than a pass per level."""
        return all(
            total_bytes <= self.pass_bytes
            for total_bytes in accumulate(map(self._bytes_if_moved, nodes))
        )

    def _in_tasks(
        self, nodes: Sequence[OpenNode]
    ) -> Iterator[tuple[list[OpenNode], int]]:
        """Group nodes into tasks of similar runtime, each with an upper bound on its distinct plays that fits a task.

        Nodes with the same path are grouped together. Each forest holds out at most one fold, so two different
        holdouts cover all plays on that path. A node's trees are divided only when a task is full, and are ordered
        by the split they will choose.
        """
        target_duration = min(
            self._duration(nodes) / (2 * self.cores), self.task_plays * LEVELS_PER_TASK
        )
        task = []
        duration = 0
        holdouts_by_path = defaultdict(set)
        num_plays = 0
        for node in sorted(nodes, key=self.passes.histogram_key):
            splitter = self.passes.splitters[node.forest]
            pending_trees = np.array(node.trees)
            pending_trees = pending_trees[
                np.argsort(
                    splitter.passed_over(pending_trees, node.number), kind="stable"
                )
            ].tolist()
            while pending_trees:
                adds_plays = (
                    splitter.held_out not in holdouts_by_path[node.path]
                    and len(holdouts_by_path[node.path]) < 2
                )
                if (
                    duration >= target_duration
                    or min(num_plays + adds_plays * node.plays, self.plays)
                    > self.task_plays
                ):
                    yield task, min(num_plays, self.plays)
                    task = []
                    duration = 0
                    holdouts_by_path = defaultdict(set)
                    num_plays = 0
                    adds_plays = True
                max_trees = math.ceil(
                    (target_duration - duration) / self._tree_duration(node)
                )
                trees = tuple(pending_trees[:max_trees])
                pending_trees = pending_trees[max_trees:]
                task.append(node._replace(trees=trees))
                holdouts_by_path[node.path].add(splitter.held_out)
                duration = duration + self._tree_duration(node) * len(trees)
                num_plays = num_plays + adds_plays * node.plays
        if task:
            yield task, min(num_plays, self.plays)

    def in_waves(
        self, nodes: Sequence[OpenNode]
    ) -> Iterator[tuple[list[list[OpenNode]], int]]:
        """Batch tasks, longest first, into waves that fit one pass, each with an upper bound on the plays shuffled."""
        wave, shuffled_plays, num_subtrees = [], 0, 0
        for task, num_plays in sorted(
            self._in_tasks(nodes), key=lambda pair: -self._duration(pair[0])
        ):
            if wave and (
                (shuffled_plays + num_plays) * self.play_bytes > self.pass_bytes
                or num_subtrees >= PASS_SUBTREES
            ):
                yield wave, shuffled_plays
                wave, shuffled_plays, num_subtrees = [], 0, 0
            wave.append(task)
            shuffled_plays = shuffled_plays + num_plays
            num_subtrees = num_subtrees + len(task)
        if wave:
            yield wave, shuffled_plays


def _children(
    nodes: Sequence[OpenNode],
    decided: DataFrame,
    cuts: Sequence[np.ndarray],
    pass_number: int,
) -> Iterator[OpenNode]:
    """Yield the child nodes of one pass's splits. A pass produces at most one split per tree and open node."""
    parent_indexes = {
        (node.forest, tree, node.number): index
        for index, node in enumerate(nodes)
        for tree in node.trees
    }
    splits_df = decided.select(
        "forest", "tree", "node", "feature", "threshold", "right_plays"
    ).dropna()
    trees_by_split = defaultdict(list)
    for forest, tree, node_id, *split in sorted(splits_df.collect()):
        trees_by_split[(parent_indexes[forest, tree, node_id], *split)].append(tree)
    for (index, feature, threshold, right_plays), trees in sorted(
        trees_by_split.items()
    ):
        parent = nodes[index]
        first_right_bin = int(cuts[feature].searchsorted(threshold)) + 1
        for is_right, num_plays in (
            (False, parent.plays - right_plays),
            (True, right_plays),
        ):
            is_larger = is_right == (2 * right_plays >= parent.plays)
            path = (*parent.path, (feature, first_right_bin, is_right))
            yield OpenNode(
                parent.forest,
                tuple(trees),
                num_plays,
                path,
                (pass_number, index) if is_larger else None,
            )
