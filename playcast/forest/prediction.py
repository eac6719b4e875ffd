"""Prediction with saved forests. Trees are broadcast to the executors, so the plays are never shuffled."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import MIN_YARDS, YARD_BINS
from playcast.forest.binning import split_into_chunks
from playcast.functions.arrow import to_list_array, to_matrix
from playcast.functions.distributions import compute_crps
from playcast.sources.folders import materialize

BUNDLE_BYTES = 384 << 20

# Upper bounds on memory per node in array form, and per leaf yard bin while held in both collected and array form.
_NODE_BYTES = 28
_ENTRY_BYTES = 16

_TRAVERSAL_BATCH_SIZE = 1 << 11
_ACCUMULATION_BATCH_SIZE = 1 << 8
_LINKING_THREADS = 4
_TREE_ID_SQL = "shiftleft(bigint(forest), 32) + tree"


class Forecaster:
    """Predicts each play by averaging its leaf distributions over the trees of a node table.

    The settings bound a forest's size regardless of the training set size, but the bound is large, so trees are
    broadcast in bundles of about ``bundle_bytes``. Bundles are applied sequentially, with partial sums materialized
    in between, and each broadcast is destroyed before the next is created. The last one is kept because the
    returned DataFrames depend on it; use the forecaster as a context manager to release it too.
    """

    def __init__(self, nodes: DataFrame, bundle_bytes: int = BUNDLE_BYTES):
        size_sql = (
            f"sum({_NODE_BYTES} + {_ENTRY_BYTES} * coalesce(array_size(yards), 0))"
        )
        trees = sorted(
            nodes.groupBy("forest", F.expr(_TREE_ID_SQL))
            .agg(F.expr(size_sql))
            .collect()
        )
        forest_ids, tree_ids, tree_bytes = np.array(trees).T
        bundle_ids = (np.cumsum(tree_bytes) - tree_bytes) // bundle_bytes
        self.trees_in = np.bincount(forest_ids)
        self.nodes = nodes
        self.bundles = [
            tree_ids[bundle_ids == bundle_id] for bundle_id in np.unique(bundle_ids)
        ]
        self._last: dict[int, Broadcast] = {}

    def __enter__(self) -> "Forecaster":
        return self

    def __exit__(self, *exc_info) -> None:
        _destroy_broadcasts(self._last)
        self._last = {}

    def predict(self, plays: DataFrame, forest_column: str | None = None) -> DataFrame:
        """Replace ``features`` with ``pmf``, the probability of each yard bin.

        By default the prediction is the unweighted mean of all forests. With ``forest_column``, each play uses
        only the forest given in that column and is processed only by the bundles that contain that forest.
        """
        divisors = self.trees_in * (
            1 if forest_column else np.count_nonzero(self.trees_in)
        )
        *earlier_bundles, last_bundle = self.bundles
        completed_dfs = []
        for tree_ids, next_tree_ids in zip(earlier_bundles, self.bundles[1:]):
            bundle = _broadcast_trees(self.nodes, tree_ids)
            next_forest = int(next_tree_ids[0] >> 32)
            if forest_column:
                forest = F.col(forest_column)
                sums_df = _add_leaf_predictions(
                    plays.filter(forest <= max(bundle)), bundle, divisors, forest_column
                )
                sums_df = materialize(
                    sums_df.withColumn(
                        "features", F.when(forest >= next_forest, F.col("features"))
                    )
                )
                completed_dfs.append(
                    sums_df.filter(forest < next_forest).drop("features")
                )
                pending_df = plays.filter(forest > max(bundle)).withColumn(
                    "pmf", F.array_repeat(F.lit(0.0), YARD_BINS)
                )
                plays = sums_df.filter(forest >= next_forest).unionByName(pending_df)
            else:
                plays = materialize(_add_leaf_predictions(plays, bundle, divisors))
            _destroy_broadcasts(bundle)
        self._last = self._last or _broadcast_trees(self.nodes, last_bundle)
        remaining_df = _add_leaf_predictions(
            plays, self._last, divisors, forest_column, is_last=True
        )
        return reduce(DataFrame.unionByName, completed_dfs, remaining_df)

    def score_first_trees(
        self, plays: DataFrame, folds: Sequence[int], tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Return the mean CRPS of the first ``k`` trees of each forest ``n`` on ``folds[n]``, per tree count ``k``.

        Each play traverses each tree once, and tasks output only scores. To allow this, a forest is never split
        across bundles: it is broadcast whole with the bundle that contains its first tree.
        """
        mean_crps = np.full((len(tree_counts), len(folds)), np.nan)
        prefix_sizes = sorted(set(tree_counts))
        pending_ids = np.concatenate(self.bundles)
        for bundled_ids in self.bundles:
            tree_ids, pending_ids = np.split(
                pending_ids,
                [np.count_nonzero(pending_ids >> 32 <= bundled_ids[-1] >> 32)],
            )
            if len(tree_ids):
                bundle = _broadcast_trees(self.nodes, tree_ids)
                scores_df = _score_tree_prefixes(plays, bundle, folds, prefix_sizes)
                for forest_id, tree_count, mean in (
                    scores_df.groupBy("forest", "trees").avg("crps").collect()
                ):
                    mean_crps[np.equal(tree_counts, tree_count), forest_id] = mean
                _destroy_broadcasts(bundle)
        return mean_crps


def _destroy_broadcasts(bundle: dict[int, Broadcast]) -> None:
    for forest in bundle.values():
        forest.destroy()


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as Parquet, which encodes the small counts and repeated thresholds in a few bits, not 64."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(batch), sink, compression="zstd", write_statistics=False
        )
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})


def _broadcast_trees(nodes: DataFrame, tree_ids: np.ndarray) -> dict[int, Broadcast]:
    """Broadcast a range of trees, one variable per forest, so that each task loads only the forests it needs."""
    first, last = tree_ids[0], tree_ids[-1]
    bundle_df = nodes.filter(
        f"forest between {first >> 32} and {last >> 32} and {_TREE_ID_SQL} between {first} and {last}"
    )
    parts = (
        bundle_df.drop("right_plays", "gain")
        .mapInArrow(_compress_batches, "part binary")
        .toArrow()["part"]
    )
    table = pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(part.as_buffer())).read() for part in parts
    )
    forest_ids = sorted(pc.unique(table["forest"]).to_pylist())
    with ThreadPoolExecutor(_LINKING_THREADS) as pool:
        forests = pool.map(
            lambda n: _build_forest_arrays(table.filter(pc.equal(table["forest"], n))),
            forest_ids,
        )
        return dict(
            zip(forest_ids, map(nodes.sparkSession.sparkContext.broadcast, forests))
        )


def _add_leaf_predictions(
    plays: DataFrame,
    bundle: dict[int, Broadcast],
    divisors: np.ndarray,
    forest_column: str | None = None,
    is_last: bool = False,
) -> DataFrame:
    """Add the bundle's contribution to each play's ``pmf``. Trees of forest ``n`` have weight ``1 / divisors[n]``."""
    passthrough_cols = [
        name
        for name in plays.columns
        if name != "pmf" and not (is_last and name == "features")
    ]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = to_matrix(batch["features"], len(batch["features"][0]))
            pmf = np.zeros((len(batch), YARD_BINS))
            if "pmf" in batch.schema.names:
                pmf += to_matrix(batch["pmf"], YARD_BINS)
            for forest_id, forest in bundle.items():
                mask = (
                    batch[forest_column].to_numpy() == forest_id
                    if forest_column
                    else np.ones(len(batch), bool)
                )
                if mask.any():
                    pmf[mask] += (
                        _sum_leaf_distributions(forest.value, features[mask])
                        / divisors[forest_id]
                    )
            yield batch.select(passthrough_cols).append_column(
                "pmf", to_list_array(pmf)
            )

    return plays.mapInArrow(
        predict_batches,
        plays.selectExpr(
            *passthrough_cols, "cast(null as array<double>) as pmf"
        ).schema,
    )


def _score_tree_prefixes(
    plays: DataFrame,
    bundle: dict[int, Broadcast],
    folds: Sequence[int],
    prefix_sizes: Sequence[int],
) -> DataFrame:
    """Compute each play's ``crps`` for each ``forest`` of its fold, truncated to each ascending count of ``trees``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest_id, forest in bundle.items():
                if not len(
                    fold_batch := batch.filter(
                        pc.equal(batch["fold"], folds[forest_id])
                    )
                ):
                    continue
                features = to_matrix(
                    fold_batch["features"], len(fold_batch["features"][0])
                )
                sums = 0
                for start, end in pairwise([0, *prefix_sizes]):
                    subforest = SimpleNamespace(
                        **vars(forest.value) | {"roots": forest.value.roots[start:end]}
                    )
                    sums = sums + _sum_leaf_distributions(subforest, features)
                    keys = {
                        "forest": np.full(len(fold_batch), forest_id),
                        "trees": np.full(len(fold_batch), end),
                    }
                    yield pa.record_batch(
                        keys
                        | {
                            "crps": compute_crps(
                                sums / end, fold_batch["yards"].to_numpy()
                            )
                        }
                    )

    validation_df = plays.filter(
        F.col("fold").isin([folds[forest_id] for forest_id in bundle])
    )
    return validation_df.mapInArrow(
        score_batches, "forest bigint, trees bigint, crps double"
    )


def _build_forest_arrays(nodes: pa.Table) -> SimpleNamespace:
    """Convert one forest's nodes to flat arrays in which a split points to its left child and a leaf to itself.

    Leaves are stored in CSR form: ``first_entry`` is each leaf's offset into ``counts`` and ``places``, and
    ``places`` holds indices into the forest's ``yard_bins``.
    """
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node_ids = nodes["node"].to_numpy()
    is_leaf = nodes["feature"].is_null().to_numpy()
    node_keys = nodes["tree"].to_numpy().astype(np.int64) << 32 | node_ids
    yards = pc.list_flatten(nodes["yards"])
    counts = pc.list_flatten(nodes["counts"]).to_numpy()
    distinct_yards = pc.unique(yards)
    entry_counts = pc.list_value_length(nodes["yards"]).fill_null(0).to_numpy()
    return SimpleNamespace(
        roots=np.flatnonzero(node_ids == 1),
        depth=int(node_ids.max()).bit_length() - 1,
        feature=nodes["feature"].fill_null(0).to_numpy(),
        threshold=nodes["threshold"].fill_null(np.inf).to_numpy(),
        left=node_keys.searchsorted(
            np.where(is_leaf, node_keys, node_keys + node_ids)
        ).astype(np.int32),
        plays=nodes["plays"].to_numpy(),
        first_entry=np.append(0, entry_counts).cumsum(dtype=np.int32),
        yard_bins=distinct_yards.to_numpy().astype(np.intp) - MIN_YARDS,
        places=pc.index_in(yards, distinct_yards).to_numpy().astype(np.uint8),
        counts=counts.astype(np.min_scalar_type(counts.max())),
    )


def _find_leaves(
    forest: SimpleNamespace, roots: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf reached for each tree and play."""
    plays = np.arange(columns.shape[1])
    nodes = roots[:, None]
    for _ in range(forest.depth):
        values = columns.take(forest.feature.take(nodes) * np.intp(len(plays)) + plays)
        nodes = np.add(
            forest.left.take(nodes),
            values > forest.threshold.take(nodes),
            dtype=np.intp,
        )
    return np.broadcast_to(nodes, (len(roots), len(plays)))


def _leaf_probabilities(forest: SimpleNamespace, leaves: np.ndarray) -> np.ndarray:
    """Return a dense matrix of each leaf's probabilities over the forest's yard bins."""
    ends = forest.first_entry.take(leaves + 1)
    sizes = ends - forest.first_entry.take(leaves)
    entries = (ends - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())
    probs = np.zeros((len(leaves), len(forest.yard_bins)))
    flat_indices = np.arange(0, probs.size, len(forest.yard_bins)).repeat(
        sizes
    ) + forest.places.take(entries)
    probs.ravel()[flat_indices] = forest.counts.take(entries) / forest.plays.take(
        leaves
    ).astype(float).repeat(sizes)
    return probs


def _sum_leaf_distributions(
    forest: SimpleNamespace, features: np.ndarray
) -> np.ndarray:
    """Sum each play's leaf distributions over all trees, in a deterministic order.

    All plays traverse one small batch of trees at a time. This keeps those trees in the CPU cache and
    decodes each leaf only once, however many plays reach it.
    """
    columns = np.ascontiguousarray(features.T)
    sums = np.zeros((len(features), len(forest.yard_bins)))
    for roots in split_into_chunks(
        forest.roots, max(1, _TRAVERSAL_BATCH_SIZE // len(features))
    ):
        leaves = _find_leaves(forest, roots, columns) - roots[0]
        is_reached = np.bincount(leaves.ravel()) > 0
        probs = _leaf_probabilities(forest, roots[0] + np.flatnonzero(is_reached))
        for leaf_indices in (is_reached.cumsum() - 1).take(leaves):
            for sum_chunk, leaf_chunk in zip(
                split_into_chunks(sums, _ACCUMULATION_BATCH_SIZE),
                split_into_chunks(leaf_indices, _ACCUMULATION_BATCH_SIZE),
            ):
                sum_chunk += probs.take(leaf_chunk, axis=0)
    dense_sums = np.zeros((len(features), YARD_BINS))
    dense_sums[:, forest.yard_bins] = sums
    return dense_sums
