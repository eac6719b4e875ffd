"""Test forest training and prediction against brute-force results on small synthetic tables."""

import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from playcast.forest import growth, prediction, subtrees
from playcast.forest.binning import find_bin_thresholds, pack_plays, unpack_plays
from playcast.forest.model import CRITERIA, ForestSettings, ForestSpec
from playcast.forest.passes import OpenNode, PassRunner, pack_counts, unpack_counts
from playcast.forest.prediction import Forecaster
from playcast.forest.splitting import SPLITTERS, Block, HistogramLayout, Splitter
from playcast.forest.subtrees import NodeTableBuilder, grow_subtrees
from playcast.operators.matrix import TrainingMatrix
from playcast.sources.folders import materialize, make_unique_path
from playcast.sources.small import create_small_df
from tests.compare import assert_same_rows

SETTINGS = ForestSettings(trees=6, max_depth=4, min_leaf=15)
SCHEMA = "play_id bigint, yards int, speed double, box int, noise double, level double, rusher_position string"


def make_synthetic_plays(num_plays=600):
    """Generate plays whose yards rise with `speed` and fall with `box`, with nulls, ties, an outlier and both extreme outcomes."""
    rng = np.random.default_rng(3)
    speed = rng.normal(4, 1, num_plays).round(2)
    box = rng.integers(5, 10, num_plays)
    yards = np.rint(3 * speed - box + rng.normal(0, 1, num_plays)).astype(int)
    yards[:2] = -99, 99
    noise = [
        500.0,
        *(None if value < -1 else value for value in rng.normal(size=num_plays - 1)),
    ]
    positions = rng.choice(np.array(["RB", "WR", "", None]), num_plays)
    return [
        list(row)
        for row in zip(
            range(num_plays), yards, speed, box, noise, [0.1] * num_plays, positions
        )
    ]


def make_training_matrix(spark, plays, num_folds=3, num_partitions=3):
    df = create_small_df(spark, plays, SCHEMA).selectExpr(
        "*", "'A' as offense_team_code", "'B' as defense_team_code"
    )
    return TrainingMatrix.fit(materialize(df.repartition(num_partitions)), num_folds)


def grow(matrix, *specs, **limits):
    return growth.train_forests(
        matrix, specs, make_unique_path(matrix.plays.sparkSession, "forests"), **limits
    )


def collect_matrix_arrays(matrix):
    _, yards, folds, features = map(np.array, zip(*sorted(matrix.rows.collect())))
    return yards, folds, features


def leaf_path_mask(leaf, features, depth=None):
    """Return a mask of the plays that satisfy the first `depth` splits (default: all) on the path to the leaf."""
    mask = np.ones(len(features), bool)
    for direction, feature, threshold in list(
        zip(leaf.path, leaf.split_features, leaf.thresholds, strict=True)
    )[:depth]:
        mask &= (features[:, feature] <= threshold) == (direction == "L")
    return mask


@pytest.fixture(scope="module")
def matrix(spark):
    return make_training_matrix(spark, make_synthetic_plays())


@pytest.fixture(scope="module")
def nodes(matrix):
    return grow(matrix, *(ForestSpec(SETTINGS, fold) for fold in range(3)))


def test_low_cardinality_features_pack_losslessly_into_shared_bytes(matrix):
    bin_thresholds = find_bin_thresholds(matrix, SETTINGS.max_bins)
    packed_values = [row.packed for row in pack_plays(matrix, bin_thresholds).collect()]
    assert sum(map(len, packed_values)) == 600 * 4
    packing = HistogramLayout(bin_thresholds).packing
    bins = packing.bin_of[
        np.arange(matrix.width),
        unpack_plays(packed_values, packing.play_bytes)[:, packing.byte_of],
    ]
    expected = np.array(
        [
            thresholds.searchsorted(values)
            for thresholds, values in zip(
                bin_thresholds, collect_matrix_arrays(matrix)[2].T
            )
        ]
    )
    assert sorted(bins.tolist()) == sorted(expected.T.tolist())


def make_synthetic_block(num_plays, bin_counts=(256, 32, 32, 13, 17, 5, 3, 2, 2, 2, 1)):
    """Return a block of random plays and their bins. All but the first 5,000 have the same yards, to produce large sums."""
    rng = np.random.default_rng(5)
    layout = HistogramLayout([np.arange(num_bins - 1.0) for num_bins in bin_counts])
    bins = rng.integers(0, bin_counts, (num_plays, len(bin_counts)))
    packed = np.zeros((num_plays, layout.packing.play_bytes), np.uint8)
    packed[:, 1] = np.where(
        np.arange(num_plays) < 5_000, rng.integers(95, 110, num_plays), 198
    )
    np.add.at(
        packed.T,
        layout.packing.byte_of,
        (bins * layout.packing.strides).T.astype(np.uint8),
    )
    return Block(packed, layout), bins


@pytest.mark.parametrize("criterion", CRITERIA)
def test_packed_feature_histograms_are_exact_for_small_and_large_nodes(criterion):
    block, bins = make_synthetic_block(30_000)
    ranks = np.rint(127 * (block.yard_bins + 0.5) / 199)
    targets = (
        [ranks, np.abs(ranks - 64)]
        if criterion == "rank"
        else [block.yard_bins == yard_bin for yard_bin in range(199)]
    )
    targets = np.column_stack([np.ones(len(bins)), *targets])
    splitter = SPLITTERS[criterion](ForestSpec(SETTINGS), np.ones(199), block.layout)
    node_indices = [np.arange(1), np.arange(0, 2_000, 3), np.arange(30_000)]
    for indices, histogram in zip(
        node_indices, splitter.histograms(block, node_indices), strict=True
    ):
        bin_mask = bins[indices][:, block.layout.feature_at] >= block.layout.bin_at
        np.testing.assert_array_equal(
            histogram, [*(bin_mask.T @ targets[indices]), targets[indices].sum(axis=0)]
        )


def test_large_nodes_are_counted_from_contiguous_arrays(monkeypatch):
    block, bins = make_synthetic_block(9_234)
    original_bincount = np.bincount
    stride_gaps = set()

    def spy_bincount(codes, *args):
        stride_gaps.add(codes.strides[0] - codes.itemsize)
        return original_bincount(codes, *args)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    (sums,) = block.sums([np.arange(len(bins))])
    np.testing.assert_array_equal(
        sums[:-1], (bins[:, block.layout.feature_at] >= block.layout.bin_at).sum(axis=0)
    )
    assert stride_gaps == {0}


def test_task_peak_memory_does_not_scale_with_tree_count(spark):
    block, _ = make_synthetic_block(5_000)
    bin_thresholds = [np.arange(num_bins - 1.0) for num_bins in block.packing.bins]
    splitters = [
        Splitter(
            ForestSpec(ForestSettings(min_leaf=2, max_depth=14)),
            np.ones(199),
            block.layout,
        )
    ]
    builder = NodeTableBuilder(
        bin_thresholds, PassRunner(bin_thresholds, splitters, 5_000).schema
    )

    def measure_nodes_and_peak_memory(num_trees):
        tracemalloc.start()
        try:
            batches = grow_subtrees(
                block,
                np.arange(5_000),
                1,
                [(0, tree) for tree in range(num_trees)],
                splitters,
                builder,
            )
            return sum(map(len, batches)), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (small_node_count, small_peak), (large_node_count, large_peak) = (
        measure_nodes_and_peak_memory(12),
        measure_nodes_and_peak_memory(60),
    )
    assert large_node_count > 3 * small_node_count and large_peak < 1.5 * small_peak


def test_copying_node_rows_out_of_block_does_not_change_subtrees(spark, monkeypatch):
    block, _ = make_synthetic_block(5_000)
    bin_thresholds = [np.arange(num_bins - 1.0) for num_bins in block.packing.bins]
    splitters = [Splitter(ForestSpec(ForestSettings()), np.ones(199), block.layout)]
    builder = NodeTableBuilder(
        bin_thresholds, PassRunner(bin_thresholds, splitters, 5_000).schema
    )

    def build_nodes(gather_range):
        monkeypatch.setattr(subtrees, "GATHERED_PLAYS", gather_range)
        batches = grow_subtrees(
            block,
            np.arange(7, 5_000),
            1,
            [(0, tree) for tree in range(6)],
            splitters,
            builder,
        )
        return {
            (row["tree"], row["node"]): row
            for batch in batches
            for row in batch.to_pylist()
        }

    assert (
        build_nodes(range(0))
        == build_nodes(range(50, 3_000))
        == build_nodes(range(10_000))
    )


@pytest.mark.parametrize(
    "task_bytes", [150, 2_000], ids=["no node fits a task", "deep nodes fit a task"]
)
def test_trees_are_independent_of_partitioning_and_task_memory_limits(
    matrix, nodes, monkeypatch, task_bytes
):
    monkeypatch.setattr(growth, "TASK_HISTOGRAM_BYTES", 300_000)
    monkeypatch.setattr(growth, "PASS_SUBTREES", 40)
    repartitioned = replace(matrix, plays=matrix.plays.repartition(7))
    assert_same_rows(
        grow(
            repartitioned,
            *(ForestSpec(SETTINGS, fold) for fold in range(3)),
            task_bytes=task_bytes,
        ),
        nodes,
    )


def test_uses_one_pass_per_level_and_sends_each_play_once_per_task(
    spark, matrix, monkeypatch, caplog
):
    def get_log_args(prefix):
        return [
            record.args for record in caplog.records if record.msg.startswith(prefix)
        ]

    caplog.set_level("DEBUG", growth.log.name)
    grow(matrix, *(ForestSpec(replace(SETTINGS, trees=400), fold) for fold in range(3)))
    ((plays_sent, num_tasks),) = get_log_args("Sending")
    assert (
        plays_sent <= 600 * num_tasks <= 600 * 2 * spark.sparkContext.defaultParallelism
    )

    caplog.clear()
    splitter = Splitter(
        ForestSpec(SETTINGS),
        np.ones(199),
        HistogramLayout(find_bin_thresholds(matrix, SETTINGS.max_bins)),
    )
    # Budget memory for the histograms of a quarter of the leaves, i.e. one per two nodes of the parent level.
    monkeypatch.setattr(
        growth,
        "TASK_HISTOGRAM_BYTES",
        8 * splitter.counts_per_node * SETTINGS.trees * 2**4 // 4,
    )
    grow(matrix, ForestSpec(SETTINGS), task_bytes=150)
    assert len(get_log_args("Counting")) == SETTINGS.max_depth + 1


def test_task_is_assigned_fewer_trees_when_histograms_are_not_shared(matrix):
    bin_thresholds = find_bin_thresholds(matrix, SETTINGS.max_bins)
    splitter = Splitter(
        ForestSpec(ForestSettings()), np.ones(199), HistogramLayout(bin_thresholds)
    )
    shared_node = OpenNode(0, tuple(range(800)), 10**6, ((0, 1, False),))
    single_tree_nodes = [
        OpenNode(0, (800 + i,), 10**6, ((1, i, False),)) for i in range(800)
    ]
    tasks = growth._ResourceLimits(
        matrix, PassRunner(bin_thresholds, [splitter], 10**7)
    )._in_tasks([shared_node, *single_tree_nodes])
    trees_by_task = [
        [tree for node in task for tree in node.trees] for task, _ in tasks
    ]
    assert sorted(sum(trees_by_task, [])) == list(range(1_600))
    assert len(trees_by_task[0]) > 1.5 * len(trees_by_task[-2])


@pytest.mark.parametrize("criterion", CRITERIA)
def test_shuffle_replication_does_not_grow_with_play_count(
    matrix, monkeypatch, criterion
):
    """Simulate a larger dataset by scaling up node counts, then divide the number of plays sent by the same factor."""
    original_children = growth._children
    original_finish = PassRunner.finish_in_tasks
    plays_sent = Counter()

    def scaled_children(*args):
        return (
            child._replace(plays=child.plays * scale)
            for child in original_children(*args)
        )

    def spy_finish(runner, plays, tasks):
        assert all(len(node.path) == 1 for task in tasks for node in task)
        plays_sent[scale] += sum(node.plays for task in tasks for node in task) // scale
        return original_finish(runner, plays, tasks)

    monkeypatch.setattr(growth, "_children", scaled_children)
    monkeypatch.setattr(PassRunner, "finish_in_tasks", spy_finish)
    for scale in (4, 4_096):
        grow(matrix, ForestSpec(replace(SETTINGS, trees=200, criterion=criterion)))
    assert 0 < plays_sent[4_096] <= plays_sent[4]


@pytest.mark.parametrize("criterion", CRITERIA)
def test_histogram_serialization_is_compact_and_lossless(matrix, criterion):
    bin_thresholds = find_bin_thresholds(matrix, SETTINGS.max_bins)
    layout = HistogramLayout(bin_thresholds)
    outcome_counts = matrix.outcomes.sum(axis=0)
    splitter = SPLITTERS[criterion](ForestSpec(SETTINGS), outcome_counts, layout)
    packed_df = pack_plays(matrix, bin_thresholds)
    (root,) = (
        PassRunner(bin_thresholds, [splitter], 600)
        .count_in_place(packed_df, [OpenNode(0, (0,), 600)], [])
        .collect()
    )
    assert len(root.counts) < 8 * splitter.counts_per_node / 5
    plays = unpack_plays(
        (row.packed for row in packed_df.collect()), layout.packing.play_bytes
    )
    counts = np.append(
        outcome_counts, splitter.histograms(Block(plays, layout), [np.arange(600)])
    )
    np.testing.assert_array_equal(unpack_counts(root.counts, layout), counts)
    for expected in (outcome_counts, 0 * counts, (2**40 + 1) * counts):
        np.testing.assert_array_equal(
            unpack_counts(pack_counts(expected, layout), layout), expected
        )


def test_no_label_leakage_from_held_out_fold(spark, nodes):
    relabelled = [
        [play_id, 50 if play_id < 200 else yards, *rest]
        for play_id, yards, *rest in make_synthetic_plays()
    ]
    assert_same_rows(
        grow(make_training_matrix(spark, relabelled), ForestSpec(SETTINGS, 0)),
        nodes.filter("forest = 0"),
    )


def test_sampling_best_feature_rank_matches_subsampling_half_the_features():
    splitter = Splitter(
        ForestSpec(SETTINGS), np.ones(199), HistogramLayout([np.zeros(1)] * 8)
    )
    sampled_ranks = splitter.passed_over(*np.divmod(np.arange(200_000), 1_000))
    best_rank_counts = Counter(min(subset) for subset in combinations(range(8), 4))
    assert np.bincount(sampled_ranks) / len(sampled_ranks) == pytest.approx(
        [best_rank_counts[rank] / 70 for rank in range(5)], abs=0.004
    )


@pytest.mark.parametrize("max_bins", [8, 32])
def test_bins_are_exact_for_low_cardinality_and_balanced_for_high_cardinality(
    matrix, max_bins
):
    *_, features = collect_matrix_arrays(matrix)
    names = [feature.name for feature in matrix.encoder.features]
    thresholds = dict(zip(names, find_bin_thresholds(matrix, max_bins)))
    assert (
        len(thresholds["level"]),
        len(thresholds["rusher_position_RB"]),
        len(thresholds["box"]),
    ) == (0, 1, 4)
    bin_sizes = np.bincount(
        thresholds["speed"].searchsorted(features[:, names.index("speed")])
    )
    assert (
        len(bin_sizes) == max_bins and bin_sizes.max() < 1.5 * len(features) / max_bins
    )


def test_features_are_materialized_between_bundles_only_for_plays_with_pending_trees(
    matrix, nodes, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(prediction, "materialize", spy_materialize)
    with Forecaster(nodes, 20_000) as forecaster:
        assert forecaster.predict(matrix.rows, "fold").count() == 600
        next_forests = [bundle[0] >> 32 for bundle in forecaster.bundles[1:]]
    assert max(next_forests) > 0
    for df, next_forest in zip(materialized_dfs, next_forests, strict=True):
        assert {
            row.fold
            for row in df.filter("features is not null").select("fold").collect()
        } <= {next_forest}


def test_forests_sharing_histograms_match_forests_trained_separately(matrix):
    overrides = [
        {"trees": 60},
        {"max_depth": 2},
        {"min_leaf": 40, "feature_share": 0.25},
        {"criterion": "distribution"},
    ]
    specs = [ForestSpec(replace(SETTINGS, **override), 1) for override in overrides]
    combined_df = grow(matrix, *specs)
    for forest_id, spec in enumerate(specs):
        assert_same_rows(
            combined_df.filter(f"forest = {forest_id}").drop("forest"),
            grow(matrix, spec).drop("forest"),
        )


def test_trees_are_collected_to_driver_in_compact_form(matrix, monkeypatch):
    nodes_df = grow(matrix, ForestSpec(replace(SETTINGS, trees=200))).coalesce(1)
    original_to_arrow = type(nodes_df).toArrow
    collected_tables = []
    baseline_bytes = original_to_arrow(nodes_df.drop("right_plays", "gain")).nbytes

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(nodes_df), "toArrow", spy_to_arrow)
    with Forecaster(nodes_df) as forecaster:
        assert sum(forecaster.predict(matrix.rows).first().pmf) == pytest.approx(1)
    assert 0 < sum(table.nbytes for table in collected_tables) < baseline_bytes / 4


@pytest.mark.parametrize(
    "wrong",
    [
        {"trees": 0},
        {"max_depth": 40},
        {"min_leaf": 0},
        {"feature_share": 0},
        {"seed": -1},
        {"max_bins": 257},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
