"""Data quality reports on tracking rows: malformed plays, unrecognized values and column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import PLAYERS_PER_SIDE, UNKNOWN
from playcast.operators import cleaning
from playcast.operators.grouping import join_skewed, scale_shuffle_partitions
from playcast.operators.lookups import Lookups
from playcast.operators.sides import IS_RUSHER_SQL
from playcast.sources import schemas
from playcast.sources.folders import materialize

PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A rank error of 1 in 4,000, and distinct counts with a standard error of about 0.6%.
_QUANTILE_ACCURACY = 4_000
_DISTINCT_SKETCH_BITS = 15

# Plays with more rows than this are treated as skewed and not collected in one task. A valid play has 22.
_OVERSIZED_PLAY_ROWS = 1_000

# For each free-text play column, the SQL condition that holds when its cleaning step fell back to the default.
_FALLBACK_CONDITIONS = {
    "stadium_type": f"stadium_type_clean = {UNKNOWN}",
    "game_weather": "weather_score = 0",
    "turf": "surface is null",
    "wind_speed": f"wind_speed_clean = {UNKNOWN}",
    "wind_direction": f"wind_direction_clean = {UNKNOWN}",
    "game_clock": "clock_seconds is null",
    "home_team": "home_code is null",
    "visitor_team": "visitor_code is null",
}


def _find_play_ids(versions_df: DataFrame, condition: str) -> DataFrame:
    """Return the ids of plays that meet an aggregate condition, materialized so the planner knows their actual size."""
    plays_df = versions_df.groupBy("play_id").agg(F.expr(condition).alias("found"))
    return materialize(plays_df.filter("found").select("play_id"))


def _count_rows_single_stage(projected_df: DataFrame) -> DataFrame:
    """Count in one aggregation. Shuffles one row per play and task, but holds a play's players and hashes in memory."""
    count_exprs = (
        "count(*) as n_rows",
        "bigint(size(collect_set(player_id))) as n_players",
        "count(*) - size(collect_set(digest)) as repeated_rows",
        f"count_if({IS_RUSHER_SQL}) as rusher_rows",
        "count_if(team = 'home') as home_rows",
        "count_if(team = 'away') as away_rows",
    )
    return projected_df.groupBy("play_id").agg(*map(F.expr, count_exprs))


def _count_rows_multi_stage(projected_df: DataFrame) -> DataFrame:
    """Count in stages. Shuffles a play's distinct rows and then its players, so it scales to plays of any size."""
    row_counts_df = projected_df.groupBy(projected_df.columns).count()
    count_exprs = (
        "sum(count) as n_rows",
        "count(distinct player_id) as n_players",
        "sum(count - 1) as repeated_rows",
        f"sum(if({IS_RUSHER_SQL}, count, 0)) as rusher_rows",
        "sum(if(team = 'home', count, 0)) as home_rows",
        "sum(if(team = 'away', count, 0)) as away_rows",
    )
    return row_counts_df.groupBy("play_id").agg(*map(F.expr, count_exprs))


def _count_rows(rows: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Compute row counts per play. Duplicates are detected by a 64-bit row hash to keep shuffled rows small."""
    hash_args = ", ".join(f"{name} is null, {name}" for name in schemas.TRACKING)
    projected_df = rows.selectExpr(
        "play_id", "player_id", "team", "rusher_id", f"xxhash64({hash_args}) as digest"
    )
    oversized_ids_df = _find_play_ids(
        versions_df, f"sum(count) > {_OVERSIZED_PLAY_ROWS}"
    )
    regular_counts_df = _count_rows_single_stage(
        join_skewed(projected_df, oversized_ids_df, schemas.PLAY_KEY, "left_anti")
    )
    return regular_counts_df.unionByName(
        _count_rows_multi_stage(
            join_skewed(projected_df, oversized_ids_df, schemas.PLAY_KEY, "left_semi")
        )
    )


def _count_inconsistent_columns(versions_df: DataFrame) -> DataFrame:
    """Count the play-level columns with conflicting values, for each play that has more than one version."""
    conflicting_df = join_skewed(
        versions_df,
        _find_play_ids(versions_df, "count(*) > 1"),
        schemas.PLAY_KEY,
        "left_semi",
    )
    mismatch_exprs = (
        f"if(min({name}) != max({name}) or count({name}) not in (0, count(*)), 1, 0)"
        for name in schemas.PLAY_COLUMNS
    )
    return conflicting_df.groupBy("play_id").agg(
        F.expr(f"{' + '.join(mismatch_exprs)} as uneven_columns")
    )


def audit_plays(tracking: DataFrame) -> DataFrame:
    """Report per-play counts of rows, players, duplicates, rushers, rows per team and inconsistent play columns."""
    scale_shuffle_partitions(tracking)
    rows = cleaning.nullify_non_finite(tracking).filter("play_id is not null")
    versions_df = materialize(rows.groupBy("play_id", *schemas.PLAY_COLUMNS).count())
    counts_df = _count_rows(rows, versions_df).join(
        _count_inconsistent_columns(versions_df), "play_id", "left"
    )
    well_formed = (
        f"n_rows = {2 * PLAYERS_PER_SIDE} and n_players = n_rows and home_rows = {PLAYERS_PER_SIDE}"
        f" and away_rows = {PLAYERS_PER_SIDE} and rusher_rows = 1 and uneven_columns = 0"
    )
    return counts_df.fillna({"uneven_columns": 0}).withColumn(
        "well_formed", F.expr(well_formed)
    )


def find_unrecognized_values(tracking: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each raw value that its cleaning step does not recognize, with its row and play counts."""
    versions_df = tracking.groupBy("play_id", *_FALLBACK_CONDITIONS).count()
    versions_df = lookups.team_codes.translate(
        versions_df, {"home_code": "home_team", "visitor_code": "visitor_team"}
    )
    stack_args = ", ".join(
        f"'{name}', if({condition}, {name}, null)"
        for name, condition in _FALLBACK_CONDITIONS.items()
    )
    play_values_df = cleaning.with_game_conditions(
        versions_df, lookups.surfaces
    ).selectExpr(
        "play_id",
        "count",
        f"stack({len(_FALLBACK_CONDITIONS)}, {stack_args}) as (column_name, raw_value)",
    )
    player_values_df = (
        cleaning.with_build(tracking)
        .filter("height_inches is null")
        .selectExpr(
            "play_id",
            "1L as count",
            "'player_height' as column_name",
            "player_height as raw_value",
        )
    )
    by_value = (
        play_values_df.unionByName(player_values_df)
        .filter("raw_value is not null")
        .groupBy("column_name", "raw_value")
    )
    return by_value.agg(
        F.sum("count").alias("n_rows"), F.count_distinct("play_id").alias("plays")
    )


def find_new_categories(
    feed: DataFrame, tracking: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the column values that are in the feed but not in the history, with counts and first arrival time."""
    key_cols = ["column_name", "raw_value"]
    known_values_df = tracking.unpivot([], list(columns), *key_cols).distinct()
    feed_values_df = feed.unpivot(
        ["play_id", "received_at"], list(columns), *key_cols
    ).filter("raw_value is not null")
    counts_df = feed_values_df.groupBy(key_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("play_id").alias("plays"),
        F.min("received_at").alias("first_received_at"),
    )
    return counts_df.join(known_values_df, key_cols, "left_anti")


def estimate_quantiles(
    rows: DataFrame, group_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and approximate ``PROFILE_QUANTILES`` per group and metric that has values."""
    percentages = ", ".join(
        f"{percentage}D" for percentage in PROFILE_QUANTILES.values()
    )
    sketch_exprs = ", ".join(
        f"struct('{name}' as metric, count({name}) as n_values,"
        f" percentile_approx({name}, array({percentages}), {_QUANTILE_ACCURACY}) as quantiles)"
        for name in metrics
    )
    profiles_df = (
        rows.groupBy(group_col)
        .agg(F.expr(f"array({sketch_exprs}) as metrics"))
        .selectExpr(group_col, "inline(metrics)")
    )
    quantile_exprs = (
        f"quantiles[{i}] as {name}" for i, name in enumerate(PROFILE_QUANTILES)
    )
    return profiles_df.filter("n_values > 0").selectExpr(
        group_col, "metric", "n_values", *quantile_exprs
    )


def estimate_distinct_counts(
    rows: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return exact non-null and null counts and a HyperLogLog distinct count per group and column.

    Values are hashed first because the sketch would skip empty strings.
    """
    sketch_exprs = ", ".join(
        f"struct('{name}' as column_name, count({name}) as filled_rows, count(*) - count({name}) as null_rows,"
        f" hll_sketch_estimate(hll_sketch_agg(if({name} is null, null, xxhash64({name})), {_DISTINCT_SKETCH_BITS}))"
        " as distinct_values)"
        for name in columns
    )
    return (
        rows.groupBy(group_col)
        .agg(F.expr(f"array({sketch_exprs}) as columns"))
        .selectExpr(group_col, "inline(columns)")
    )
