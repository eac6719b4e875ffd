"""Test the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from playcast.operators import grouping
from playcast.operators.grouping import join_in_blocks, repartition_small_scan
from playcast.operators.plays import build_play_table
from playcast.plans import cleaning, forecasts, matrices, plays, quality
from playcast.plans.common import build_lookups
from playcast.sources.folders import materialize
from playcast.sources.inputs import Inputs
from playcast.sources.schemas import DELIVERY_KEY, PLAY_KEY, TRACKING_FEED
from tests.compare import TABLES, assert_same_rows, run_named_statement

# Simulate large tables: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_dir(spark, tiny_dir, tmp_path_factory):
    """Write a skewed dataset in which one valid play holds more than a third of the tracking rows."""
    output_dir = tmp_path_factory.mktemp("hot")
    hot_play_id = plays.play_features(spark, tiny_dir).agg(F.min("play_id")).first()[0]
    for name in TABLES:
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        if name == "tracking":
            should_reassign = F.expr("player_id != rusher_id and player_id % 5 < 2")
            df = df.withColumn(
                "play_id",
                F.when(should_reassign, hot_play_id).otherwise(F.col("play_id")),
            )
        df.repartition(8).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query", [cleaning.attach_rusher_team, plays.position_means, plays.player_features]
)
def test_skew_join_splits_hot_key_without_changing_results(
    spark, hot_dir, configure, capsys, query
):
    expected = query(spark, hot_dir).toArrow()
    configure(LARGE_SCALE_SETTINGS)
    actual_df = query(spark, hot_dir)
    assert_same_rows(actual_df, expected)
    assert "skew=true" in get_query_plan(actual_df, capsys)


def test_play_table_scans_input_three_times_and_uses_skew_join(
    spark, hot_dir, configure, capsys
):
    inputs = Inputs(spark, hot_dir)
    expected = build_play_table(
        inputs.tracking, PLAY_KEY, build_lookups(inputs)
    ).toArrow()
    configure(LARGE_SCALE_SETTINGS)
    actual_df = build_play_table(inputs.tracking, PLAY_KEY, build_lookups(inputs))
    assert_same_rows(actual_df, expected)
    final_plan = get_query_plan(actual_df, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 3 and "skew=true" in final_plan


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_audit_shuffles_by_player_only_for_skewed_input(
    spark, tiny_dir, hot_dir, configure, capsys, settings
):
    configure(settings)
    for input_dir in (tiny_dir, hot_dir):
        audit_df = quality.validate_plays(spark, input_dir)
        assert_same_rows(audit_df, run_named_statement("validate_plays", input_dir))
        final_plan = get_query_plan(audit_df, capsys).partition("== Initial Plan ==")[0]
        player_exchange_ids = re.findall(
            r"\((\d+)\) Exchange\n.*\n.*hashpartitioning\(.*player_id",
            get_query_plan(audit_df, capsys),
        )
        assert any(
            f"Exchange ({node_id})" in final_plan for node_id in player_exchange_ids
        ) == (input_dir == hot_dir)


@pytest.mark.parametrize(
    "query", [plays.feed_play_features, forecasts.crps_by_situation, plays.pair_teams]
)
def test_plans_avoid_unscalable_operators_on_large_tables(
    spark, tiny_dir, configure, capsys, query
):
    configure(LARGE_SCALE_SETTINGS)
    assert not re.search(
        "Broadcast|Cartesian|Window|SinglePartition",
        get_query_plan(query(spark, tiny_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [cleaning.classify_stadium, cleaning.role_flags, cleaning.filter_valid_outcomes],
)
def test_row_cleaning_avoids_shuffles_and_python_udfs(spark, tiny_dir, capsys, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query(spark, tiny_dir), capsys)
    )


def test_side_means_uses_single_scan_with_column_pruning(spark, tiny_dir, capsys):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        get_query_plan(plays.side_means(spark, tiny_dir), capsys),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "play_id",
        "player_id",
        "team",
        "speed",
        "accel",
        "rusher_id",
    ]


def test_feature_vectors_support_downstream_filters_and_joins(spark, tiny_dir):
    """Filtering on the vector must not trigger optimizer constraint propagation across every feature."""
    exploded_df = matrices.scoring_matrix(spark, tiny_dir).select(
        "play_id", F.posexplode("features")
    )
    assert (
        exploded_df.join(Inputs(spark, tiny_dir).results, "play_id")
        .filter("pos = 0 and col is not null")
        .count()
        > 0
    )


def test_block_join_matches_inner_join_and_distributes_many_to_many_hot_key(
    spark, configure
):
    configure(
        LARGE_SCALE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) as key", "id as a")
    right_df = spark.range(260).selectExpr(
        "case when id < 90 then 0 when id < 190 then -1 else id end as key", "id as b"
    )
    joined_df = join_in_blocks(left_df, right_df, ["key"], block_rows=16)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    single_partition_df = spark.range(0, 40_000, 1, 1)
    multi_partition_df = spark.range(0, 40_000, 1, 8)
    assert repartition_small_scan(multi_partition_df) is multi_partition_df
    partition_sizes = [
        row["count"]
        for row in repartition_small_scan(single_partition_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 40_000)


def test_scan_partition_size_is_bounded_at_low_parallelism(spark, configure):
    noise_exprs = (f"xxhash64(id, {i}) as noise_{i}" for i in range(8))
    df = materialize(spark.range(0, 1_000_000, 1, 8).selectExpr(*noise_exprs))
    configure({"spark.sql.files.minPartitionNum": "1"})
    assert (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 250_000
    )


@pytest.mark.parametrize("query", [plays.position_means, plays.feed_play_features])
def test_shuffle_partition_count_scales_with_input_size(
    spark, tiny_dir, tmp_path, configure, monkeypatch, query
):
    input_dir = tmp_path / "with a space"
    input_dir.symlink_to(tiny_dir)
    expected = query(spark, tiny_dir).toArrow()
    monkeypatch.setattr(grouping, "FILE_BYTES_PER_SHUFFLE_PARTITION", 1 << 10)
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    configure(
        LARGE_SCALE_SETTINGS
        | {
            f"{coalesce_prefix}.initialPartitionNum": "2",
            f"{coalesce_prefix}.minPartitionSize": "1",
        }
    )
    actual_df = query(spark, str(input_dir))
    assert_same_rows(actual_df, expected)
    assert actual_df.rdd.getNumPartitions() > 8
