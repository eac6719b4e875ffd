"""Forest hyperparameters and the schema of the node table, which has one row per node."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Nodes use binary heap numbering: the root is 1, and node n has children 2n (left) and 2n + 1 (right).
# A split sends plays with feature > threshold to the right, and ``right_plays`` is their count. A leaf has
# a null feature; it stores the distinct ``yards`` of its plays in ascending order, and the ``counts`` of each.
NODE_SCHEMA = (
    "forest int, tree int, node int, plays bigint, feature int, threshold double, right_plays bigint, gain double, "
    "yards array<tinyint>, counts array<bigint>"
)
MAX_DEPTH = 16
NO_FOLD = -1
CRITERIA = ("rank", "distribution")


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. There is no bootstrap sampling: trees differ only by per-split feature subsampling.

    Each feature is discretized into at most ``max_bins`` bins. The ``rank`` criterion splits on differences in the
    location or spread of yards gained. ``distribution`` splits on differences in the probability of any single
    yardage value, but is slower.
    """

    trees: int = 200
    max_depth: int = 10
    min_leaf: int = 20
    feature_share: float = 0.5
    seed: int = 0
    max_bins: int = 32
    criterion: str = "rank"

    def __post_init__(self):
        if self.trees < 1 or self.min_leaf < 1 or self.seed < 0:
            raise ValueError(
                "trees and min_leaf must be at least 1, and seed at least 0"
            )
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 0 to {MAX_DEPTH}")
        if not 0 < self.feature_share <= 1:
            raise ValueError("feature_share must be above 0 and at most 1")
        if not 2 <= self.max_bins <= 256:
            raise ValueError(
                "max_bins must be from 2 to 256, as a bin is stored in one byte"
            )
        if self.criterion not in CRITERIA:
            raise ValueError(f"criterion must be one of {', '.join(CRITERIA)}")

    def may_split(self, node_id: int, num_plays: int) -> bool:
        """Return whether ``max_depth`` and ``min_leaf`` allow the node to be split."""
        return node_id.bit_length() <= self.max_depth and num_plays >= 2 * self.min_leaf


@dataclass(frozen=True)
class ForestSpec:
    """Specification of one forest, trained on all plays outside the ``held_out`` fold."""

    settings: ForestSettings
    held_out: int = NO_FOLD


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of the forests saved under ``path``."""
    return (
        spark.read.schema(NODE_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    )
