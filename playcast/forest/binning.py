"""Compute candidate split thresholds for each feature and encode plays as packed bin indices."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import MIN_YARDS
from playcast.functions.arrow import to_matrix
from playcast.functions.numbers import posexplode_non_empty
from playcast.operators.matrix import TrainingMatrix

# Values are bucketed into grid cells and counted. The first term gives fine resolution relative to the feature's
# spread. The second gives it relative to the value itself, in case an outlier has inflated that spread. The offset
# keeps cell boundaries away from round values, which floating-point error would otherwise split across two cells.
_GRID_CELL_SQL = "floor(128 * value + 64 * asinh(unscaled) + 0.3819660113D)"

# Thresholds sit just below the midpoint to the next value, since the exact midpoint could equal an unseen integer.
_THRESHOLD_GAP_FRACTION = 0.4858682718

# Byte layout of a packed play: its fold, its yard bin, then the codes that encode its feature bins.
FOLD_BYTE, YARDS_BYTE, FIRST_FEATURE_BYTE = range(3)
CODES_PER_BYTE = 256

ROWS_PER_CHUNK = 1000


class FeaturePacking:
    """Mixed-radix packing of feature bins into bytes. Each feature is one digit, with its bin count as the radix.

    ``members`` lists the features in each byte, sorted so that bytes with the same radices are adjacent. The bin
    index of a feature is ``bin_of[feature, play[byte_of[feature]]]``.
    """

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.bins = np.array([len(thresholds) + 1 for thresholds in cuts])
        groups_by_code_count = defaultdict(list)
        for feature in np.argsort(-self.bins, kind="stable").tolist():
            num_bins = int(self.bins[feature])
            num_codes = max(
                (
                    n
                    for n, groups in groups_by_code_count.items()
                    if groups and n * num_bins <= CODES_PER_BYTE
                ),
                default=1,
            )
            group = (
                groups_by_code_count[num_codes].pop()
                if groups_by_code_count[num_codes]
                else []
            )
            groups_by_code_count[num_codes * num_bins].append([*group, feature])
        self.members = sorted(
            (
                features
                for groups in groups_by_code_count.values()
                for features in groups
            ),
            key=self.bases,
        )
        self.play_bytes = FIRST_FEATURE_BYTE + len(self.members)
        self.byte_of, self.strides = np.zeros((2, len(cuts)), int)
        for byte_index, features in enumerate(self.members, FIRST_FEATURE_BYTE):
            self.byte_of[features] = byte_index
            self.strides[features] = (
                np.cumprod(self.bins[features]) // self.bins[features]
            )
        self.bin_of = (
            np.arange(CODES_PER_BYTE) // self.strides[:, None] % self.bins[:, None]
        ).astype(np.uint8)

    def bases(self, features: list[int]) -> list[int]:
        return self.bins[features].tolist()


def find_bin_thresholds(matrix: TrainingMatrix, max_bins: int) -> list[np.ndarray]:
    """Return ascending bin thresholds for each scaled feature.

    Low-cardinality features are cut between all adjacent values, and other features at quantiles. The quantiles
    use exact counts rather than a sketch, so they do not depend on how the plays are partitioned. Fewer than
    ``max_bins`` values per feature are collected to the driver.
    """
    cells_df = (
        matrix.rows.select(posexplode_non_empty("features", "feature", "value"))
        .withColumn("unscaled", matrix.encoder.unscale("feature", "value"))
        .groupBy("feature", F.expr(f"{_GRID_CELL_SQL} as cell"))
        .agg(
            F.count("*").alias("plays"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    cumulative_df = cells_df.selectExpr(
        "*",
        "lead(lowest) over (partition by feature order by cell) - highest as gap",
        "sum(plays) over (partition by feature order by cell) as up_to_here",
        "sum(plays) over (partition by feature) as total",
        "count(*) over (partition by feature) as cells",
    )
    is_quantile_boundary = f"(up_to_here * {max_bins}) div total > ((up_to_here - plays) * {max_bins}) div total"
    boundaries_df = cumulative_df.filter(
        f"gap is not null and (cells <= {max_bins} or {is_quantile_boundary})"
    )
    cuts = [[] for _ in range(matrix.width)]
    for feature, threshold in boundaries_df.selectExpr(
        "feature", f"highest + {_THRESHOLD_GAP_FRACTION}D * gap"
    ).collect():
        cuts[feature].append(threshold)
    return [np.sort(thresholds) for thresholds in cuts]


def pack_plays(matrix: TrainingMatrix, cuts: list[np.ndarray]) -> DataFrame:
    """Encode each chunk of plays as one binary ``packed`` value. A value's bin is the number of cuts below it."""
    packing = FeaturePacking(cuts)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"], len(cuts))
            packed = np.zeros((len(batch), packing.play_bytes), np.uint8)
            packed[:, FOLD_BYTE] = batch["fold"]
            packed[:, YARDS_BYTE] = batch["yards"].to_numpy() - MIN_YARDS
            for values, thresholds, byte_index, stride in zip(
                features.T, cuts, packing.byte_of, packing.strides
            ):
                packed[:, byte_index] += (
                    stride * thresholds.searchsorted(values)
                ).astype(np.uint8)
            yield pa.record_batch(
                {
                    "packed": pa.array(
                        [chunk.tobytes() for chunk in split_into_chunks(packed)],
                        pa.binary(),
                    )
                }
            )

    return matrix.rows.select("fold", "yards", "features").mapInArrow(
        pack_batches, "packed binary"
    )


def unpack_plays(chunks: Iterable[bytes], play_bytes: int) -> np.ndarray:
    """Concatenate packed chunks into one row of bytes per play, appending incrementally to avoid a second copy."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
    return np.frombuffer(buffer, np.uint8).reshape(-1, play_bytes)


def split_into_chunks(
    rows: np.ndarray, chunk_size: int = ROWS_PER_CHUNK
) -> list[np.ndarray]:
    """Split an array into views of consecutive rows. The default size keeps a chunk's working set in the CPU cache."""
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
