"""Test array-based forests using synthetic decision stumps with many distinct yard values per leaf."""

import pickle

import numpy as np
import pyarrow as pa

from playcast.forest import prediction


def test_forest_arrays_are_compact_and_predictions_are_independent_of_batch_size():
    rng, rows = np.random.default_rng(7), []
    counts = rng.integers(0, 900, (50, 2, 199))
    thresholds = rng.random(50)
    features = rng.random((3_000, 2))
    counts[rng.random(counts.shape) < 0.6] = 0
    for tree, leaves in enumerate(counts):
        split = {
            "feature": tree % 2,
            "threshold": thresholds[tree],
            "yards": None,
            "counts": None,
        }
        rows.append({"tree": tree, "node": 1, "plays": leaves.sum()} | split)
        for node, leaf in enumerate(leaves, 2):
            nonzero_bins = np.flatnonzero(leaf)
            rows.append(
                {
                    "tree": tree,
                    "node": node,
                    "plays": leaf.sum(),
                    "yards": nonzero_bins - 99,
                    "counts": leaf[nonzero_bins],
                }
            )
    forest = prediction._build_forest_arrays(pa.Table.from_pylist(rows))
    assert len(pickle.dumps(forest)) < 5 * np.count_nonzero(counts)

    probabilities = counts / counts.sum(axis=2, keepdims=True)
    expected = sum(
        probabilities[tree, 1 * (features[:, tree % 2] > thresholds[tree])]
        for tree in range(50)
    )
    for batch_size in (1, 300, 3_000):
        np.testing.assert_array_equal(
            prediction._sum_leaf_distributions(forest, features[:batch_size]),
            expected[:batch_size],
        )
