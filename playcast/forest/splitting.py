"""Executor-side computation for ``growth``: building histograms from a block of plays and selecting splits.

The default criterion is the reduction in squared error of the plays' *rank* among all training outcomes, plus
that of the rank's distance from the median. The first term detects a shift in the distribution and the second
a change in its spread; both are robust to outliers such as breakaway runs. Both targets are integers, so histograms
sum exactly in any order and the trees do not depend on partitioning or task retries.
"""

import copy
import math
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

from playcast.football import YARD_BINS
from playcast.forest.binning import (
    CODES_PER_BYTE,
    FIRST_FEATURE_BYTE,
    ROWS_PER_CHUNK,
    YARDS_BYTE,
    FeaturePacking,
    split_into_chunks,
)
from playcast.forest.model import ForestSpec

# The three sums over ``_MAX_PLAYS_PER_WORD`` plays are packed into the 53-bit significand of a double.
# The rank sum of a block fits in 31 bits.
MAX_BLOCK_PLAYS = 1 << 24
_MAX_RANK = 127
_MAX_PLAYS_PER_WORD = 8000
_SUM_SHIFTS, _SUM_BITS = (0, 13, 33), (13, 20, 20)

_GROUPS_PER_BATCH = 16
_TRANSPOSE_CHUNK_PLAYS = 400

# Building a table of code counts per yard value only pays off for nodes with more plays than this.
_SMALL_NODE_PLAYS = 1000


class Split(NamedTuple):
    """A node split: plays whose ``feature`` bin is at least ``first_right`` go to the right child."""

    feature: int
    first_right: int
    right_plays: int
    gain: float


class HistogramLayout:
    """Maps each feature and bin to a cell of a flat histogram, whose last cell holds the node's totals.

    Cells are grouped into one contiguous slab per bin index, with features ordered by descending bin count. Each
    slab therefore aligns with the start of the previous one, and sums across bins are slice operations. The cell
    index is ``starts[bin] + places[feature]``; ``bin_at`` and ``feature_at`` are the inverse mapping, and
    ``cells_of`` lists each feature's cells, padded with cell 0.
    """

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.packing = FeaturePacking(cuts)
        bins = self.packing.bins
        order = np.argsort(-bins, kind="stable")
        has_bin = bins[order] > np.arange(bins.max())[:, None]
        widths = has_bin.sum(axis=1)
        self.size = int(widths.sum()) + 1
        self.starts = np.cumsum(widths) - widths
        self.places = np.argsort(order)
        self.slabs = list(zip(self.starts.tolist(), widths.tolist()))
        self.bin_at = np.nonzero(has_bin)[0]
        self.feature_at = order[np.nonzero(has_bin)[1]]
        self.cells_of = np.where(
            has_bin.T[self.places], self.starts + self.places[:, None], 0
        )

    @cached_property
    def _decoding(self) -> tuple[list[tuple[slice, np.ndarray]], np.ndarray]:
        """A code-to-cell indicator matrix per run of bytes with equal bases, and each cell's index in their output."""
        packing, decoders, cells = self.packing, [], []
        for bases, group in groupby(packing.members, packing.bases):
            group = list(group)
            digits = packing.bin_of[group[0], : math.prod(bases)]
            indicators = np.hstack(
                [
                    digit[:, None] >= np.arange(base)
                    for digit, base in zip(digits, bases)
                ]
            )
            first_byte = packing.byte_of[group[0][0]]
            decoders.append(
                (slice(first_byte, first_byte + len(group)), indicators.astype(float))
            )
            cells += [
                self.cells_of[feature, :base]
                for features in group
                for feature, base in zip(features, bases)
            ]
        return decoders, np.append(np.argsort(np.concatenate(cells)), 0)

    def cell_sums(self, code_sums: np.ndarray) -> np.ndarray:
        """Convert sums per (byte, group, code) to sums per (group, cell), over the cell's bin and all higher bins."""
        decoders, order = self._decoding
        num_groups = code_sums.shape[1]
        parts = (
            code_sums[byte_slice, :, : len(indicators)] @ indicators
            for byte_slice, indicators in decoders
        )
        return np.hstack(
            [part.swapaxes(0, 1).reshape(num_groups, -1) for part in parts]
        ).take(order, 1)


def _to_column_major(plays: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks so that each play is fetched from memory only once."""
    columns = np.empty(plays.shape[::-1], np.uint8)
    for source, target in zip(
        split_into_chunks(plays, _TRANSPOSE_CHUNK_PLAYS),
        split_into_chunks(columns.T, _TRANSPOSE_CHUNK_PLAYS),
    ):
        target[:] = source
    return columns


class Block:
    """A block of packed plays. Counting is done per byte code, so one addition covers all features in a byte."""

    def __init__(self, packed: np.ndarray, layout: HistogramLayout):
        self.packed = packed
        self.layout = layout
        self.packing = layout.packing
        self.columns = packed.T
        self.yard_bins = packed[:, YARDS_BYTE].copy()
        num_codes = packed.shape[1] * CODES_PER_BYTE
        self._first_codes = np.tile(
            np.arange(0, num_codes, CODES_PER_BYTE, np.min_scalar_type(num_codes)),
            (ROWS_PER_CHUNK, 1),
        )
        self._code_sums = np.empty((packed.shape[1], _GROUPS_PER_BATCH, CODES_PER_BYTE))

    def gathered(self, rows: np.ndarray) -> "Block":
        """Copy the given rows into a contiguous block, stored in both row-major and column-major order."""
        block = copy.copy(self)
        block.packed = self.packed.take(rows, 0)
        block.columns = _to_column_major(block.packed)
        block.yard_bins = block.columns[YARDS_BYTE]
        return block

    def outcomes(self, rows: np.ndarray) -> np.ndarray:
        """Count the given rows per yard bin."""
        return np.bincount(self.yard_bins.take(rows), minlength=YARD_BINS)

    def goes_right(
        self, rows: np.ndarray, feature: int, first_right: int
    ) -> np.ndarray:
        """Return a mask of the rows whose ``feature`` bin is at least ``first_right``."""
        codes = self.columns[self.packing.byte_of[feature]][
            rows.astype(np.intp, copy=False)
        ]
        return (self.packing.bin_of[feature] >= first_right).take(codes)

    def sums(
        self, groups: Sequence[np.ndarray], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """For each non-empty group of rows and each cell, count the plays in that bin or a higher one.

        With ``weights``, each play is weighted by the integer given for its yard bin.
        """
        sums = np.empty((len(groups), self.layout.size), np.int64)
        for batch, target in zip(
            batched(groups, _GROUPS_PER_BATCH),
            split_into_chunks(sums, _GROUPS_PER_BATCH),
        ):
            for index, rows in enumerate(batch):
                self._count_codes(rows, weights, self._code_sums[:, index])
            target[:] = self.layout.cell_sums(self._code_sums[:, : len(batch)])
        return sums

    def _count_codes(
        self, rows: np.ndarray, weights: np.ndarray | None, out: np.ndarray
    ) -> None:
        """Count codes into ``out``: small chunks in one call, large ones per byte to keep the counts in L1 cache."""
        for chunk_index, chunk in enumerate(
            split_into_chunks(rows, _MAX_PLAYS_PER_WORD)
        ):
            plays = self.packed.take(chunk, 0)
            row_weights = (
                None if weights is None else weights.take(plays[:, YARDS_BYTE])
            )
            if len(chunk) > ROWS_PER_CHUNK:
                columns = _to_column_major(plays[:, FIRST_FEATURE_BYTE:])
                counts = np.array(
                    [
                        np.bincount(codes, row_weights, CODES_PER_BYTE)
                        for codes in columns
                    ]
                )
            else:
                codes = (plays + self._first_codes[: len(chunk)]).ravel()
                counts = np.bincount(
                    codes,
                    None if row_weights is None else row_weights.repeat(len(out)),
                    out.size,
                )
                counts = counts.reshape(out.shape)[FIRST_FEATURE_BYTE:]
            out[FIRST_FEATURE_BYTE:] = (
                counts + out[FIRST_FEATURE_BYTE:] if chunk_index else counts
            )

    @cached_property
    def _cell_of_code(self) -> np.ndarray:
        return self.layout.starts[self.packing.bin_of] + self.layout.places[:, None]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the histogram cell index for each row and feature."""
        codes = self.packed.take(rows, 0).take(self.packing.byte_of, 1)
        return self._cell_of_code.take(
            codes + np.arange(0, self._cell_of_code.size, CODES_PER_BYTE)
        )

    def add_higher_bins(self, histograms: np.ndarray) -> np.ndarray:
        """Accumulate each node's histogram in place so that a cell counts the plays in its bin or a higher one."""
        slabs = self.layout.slabs
        for (start, width), (lower_start, _) in zip(slabs[:1:-1], slabs[-2:0:-1]):
            histograms[:, lower_start : lower_start + width] += histograms[
                :, start : start + width
            ]
        return histograms


class Splitter:
    """Selects the splits for one forest, given its training play counts per yard bin."""

    # Statistics per cell, the scale of the target, and the number of node histograms that fit in the CPU cache.
    sums, unit, nodes_at_once = 3, _MAX_RANK, 32

    def __init__(self, spec: ForestSpec, outcomes: np.ndarray, layout: HistogramLayout):
        self.settings = spec.settings
        self.held_out = spec.held_out
        self.layout = layout
        ranks = np.rint(
            _MAX_RANK * (np.cumsum(outcomes) - outcomes / 2) / outcomes.sum()
        )
        distances = np.abs(ranks - np.rint(_MAX_RANK / 2))
        self.tallies = sum(
            stat * 2.0**shift for stat, shift in zip((1, ranks, distances), _SUM_SHIFTS)
        )
        num_features = len(layout.places)
        subset_size = max(1, int(spec.settings.feature_share * num_features))
        remaining = np.arange(num_features, subset_size - 1, -1)
        self._chance_within = 1 - np.cumprod(1 - subset_size / remaining)
        self._salt = np.random.SeedSequence(
            [spec.settings.seed, spec.held_out + 1]
        ).generate_state(1, np.uint64)

    @property
    def counts_per_node(self) -> int:
        """The length of a node's count vector: its plays per yard bin, followed by its histogram."""
        return YARD_BINS + self.sums * self.layout.size

    def histograms(self, block: Block, node_rows: Sequence[np.ndarray]) -> np.ndarray:
        """For each node and cell, compute the count, rank sum and distance sum over that bin and all higher bins."""
        sums = np.zeros((len(node_rows), self.sums, self.layout.size), np.int32)
        chunks = (
            (index, chunk)
            for index, rows in enumerate(node_rows)
            for chunk in split_into_chunks(rows, _MAX_PLAYS_PER_WORD)
        )
        for batch in batched(chunks, _GROUPS_PER_BATCH):
            words = block.sums([chunk for _, chunk in batch], self.tallies)
            stats = [
                (words >> shift).astype(np.int32) & (1 << bits) - 1
                for shift, bits in zip(_SUM_SHIFTS, _SUM_BITS)
            ]
            for (index, _), chunk_sums in zip(batch, np.stack(stats, axis=1)):
                sums[index] += chunk_sums
        return sums.swapaxes(1, 2)

    def passed_over(self, tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Sample how many top-ranked features are excluded from the random feature subset of each tree and node.

        Only the best feature in a subset matters, so sampling its rank by gain (a negative hypergeometric
        variable) is equivalent to sampling the subset. The random value is a SplitMix64 hash.
        """
        state = (tree_ids << 32 | node_ids).astype(
            np.uint64
        ) * 0x9E3779B97F4A7C15 + self._salt
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ state >> shift) * factor
        return self._chance_within.searchsorted((state >> 11) / 2**53, side="right")

    def _merits(self, histograms: np.ndarray) -> np.ndarray:
        """Return the reduction in mean squared error from splitting at each cell, or 0 if a child is too small."""
        right = np.ascontiguousarray(histograms[..., 0])
        left = right[:, -1:] - right
        sizes, deviation, spread_deviation = (
            histograms[..., stat].astype(np.float32) for stat in range(self.sums)
        )
        for sums in (deviation, spread_deviation):
            sums -= sizes * (sums[:, -1:] / sizes[:, -1:])
            sums *= sums
        deviation += spread_deviation
        deviation *= np.minimum(left, right) >= self.settings.min_leaf
        sizes *= left.astype(np.float32)
        return np.divide(deviation, np.maximum(sizes, 1, out=sizes), out=deviation)

    def choose(
        self, histograms: np.ndarray, requests: Sequence[tuple[int, int, int]]
    ) -> list[Split | None]:
        """Return the best split in the feature subset of each ``(histogram index, tree, node)``, or None if no gain."""
        layout = self.layout
        hist_indices, tree_ids, node_ids = np.array(requests).T
        feature_ranks = self.passed_over(tree_ids, node_ids)
        scores = self._merits(histograms)
        scores[:, : len(layout.places)] = 0
        # Repeatedly record and mask out each node's best feature, until every sampled rank is covered.
        all_indices = np.arange(len(scores))
        cells, gains = [], []
        for _ in range(feature_ranks.max() + 1):
            best = scores.argmax(axis=1)
            cells.append(best)
            gains.append(scores[all_indices, best])
            scores[all_indices[:, None], layout.cells_of[layout.feature_at[best]]] = 0
        cell = np.array(cells)[feature_ranks, hist_indices]
        gain = np.array(gains, float)[feature_ranks, hist_indices]
        gain *= histograms[hist_indices, -1, 0] / self.unit**2
        fields = (
            layout.feature_at[cell],
            layout.bin_at[cell],
            histograms[hist_indices, cell, 0],
            gain,
        )
        return [
            Split(*split) if split[-1] > 0 else None
            for split in zip(*(field.tolist() for field in fields))
        ]


class DistributionSplitter(Splitter):
    """Scores splits by the squared error of the one-hot encoded yards gained."""

    unit, nodes_at_once = 1, 1

    def __init__(self, spec: ForestSpec, outcomes: np.ndarray, layout: HistogramLayout):
        super().__init__(spec, outcomes, layout)
        self.sum_of_yard_bin = np.cumsum(outcomes > 0)
        self.sums = 1 + int(self.sum_of_yard_bin[-1])

    def histograms(self, block: Block, node_rows: Sequence[np.ndarray]) -> np.ndarray:
        """Build histograms whose cells hold a total count, then one count per yard value in the training data."""
        counts = np.zeros((len(node_rows), self.layout.size, self.sums), np.int32)
        for histogram, rows in zip(counts, node_rows):
            classes = self.sum_of_yard_bin.take(block.yard_bins.take(rows))
            totals = np.bincount(classes, minlength=self.sums)
            if len(rows) > _SMALL_NODE_PLAYS:
                observed = np.flatnonzero(totals)
                sorted_rows = rows.take(
                    np.argsort(classes.astype(np.uint8), kind="stable")
                )
                sums = block.sums(
                    np.split(sorted_rows, np.cumsum(totals[observed])[:-1])
                )
                histogram[:, 0], histogram[:, observed] = sums.sum(axis=0), sums.T
            else:
                cells = block.cells(rows)
                np.add.at(
                    histogram.ravel(),
                    (cells * self.sums + classes[:, None]).ravel(),
                    np.int32(1),
                )
                histogram[:, 0], totals[0] = np.bincount(
                    cells.ravel(), minlength=self.layout.size
                ), len(rows)
                block.add_higher_bins(histogram[None])
                histogram[: len(self.layout.places)] = histogram[-1] = totals
        return counts

    def _merits(self, histograms: np.ndarray) -> np.ndarray:
        """Score each cell. Deviations are integers, so a split that leaves the distribution unchanged is exactly 0."""
        scores = np.zeros(histograms.shape[:2])
        for node_scores, histogram in zip(scores, histograms):
            total = float(histogram[-1, 0])
            right = histogram[:, 0]
            cells = np.flatnonzero(
                np.minimum(right, total - right) >= self.settings.min_leaf
            )
            observed = 1 + np.flatnonzero(histogram[-1, 1:])
            right = right[cells].astype(float)
            deviation = histogram.take(cells, 0).take(observed, 1) * total - np.outer(
                right, histogram[-1, observed]
            )
            node_scores[cells] = np.einsum("cy,cy->c", deviation, deviation) / (
                right * (total - right) * total**2
            )
        return scores


SPLITTERS = {"rank": Splitter, "distribution": DistributionSplitter}
