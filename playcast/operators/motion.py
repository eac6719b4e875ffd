"""Mean speed and acceleration per side, computed from per-team partial aggregates that merge in any order.

The team whose totals include the rusher row is the offense, so assigning sides needs no join or window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.operators.cleaning import nullify_non_finite
from playcast.operators.sides import IS_RUSHER_SQL, SIDE_PREDICATES

MOTION_METRICS = ("speed", "accel")
SIDE_MEAN_COLUMNS = [
    f"{side}_mean_{metric}" for side in SIDE_PREDICATES for metric in MOTION_METRICS
]


def motion_total_aggs() -> list[Column]:
    """Return the partial sums and counts that ``side_motion_mean_aggs`` rolls up at a coarser grain."""
    return [
        F.expr(f"{agg_func}({metric}) as {metric}_{agg_func}")
        for metric in MOTION_METRICS
        for agg_func in ("sum", "count")
    ]


def side_total_sql(column: str, side: str) -> str:
    """Build SQL that sums a column over one side, defaulting to 0 if there are no values."""
    return f"coalesce(sum({column}) filter (where {SIDE_PREDICATES[side]}), 0)"


def side_motion_mean_aggs() -> list[Column]:
    """Return aggregates that compute each side's mean speed and acceleration from ``motion_total_aggs``."""
    mean_exprs = (
        f"try_divide({side_total_sql(f'{metric}_sum', side)}, {side_total_sql(f'{metric}_count', side)})"
        for side in SIDE_PREDICATES
        for metric in MOTION_METRICS
    )
    return [
        F.expr(f"{mean_expr} as {name}")
        for mean_expr, name in zip(mean_exprs, SIDE_MEAN_COLUMNS)
    ]


def aggregate_team_totals(
    df: DataFrame, keys: Sequence[str], rusher_columns: Sequence[str] = ("speed",)
) -> DataFrame:
    """Compute row counts and motion totals per snapshot and team, with the rusher's values as ``rusher_<column>``."""
    rusher_aggs = (
        F.expr(f"max({name}) filter (where {IS_RUSHER_SQL}) as rusher_{name}")
        for name in rusher_columns
    )
    count_aggs = F.expr("count(*) as n_rows"), F.expr(
        f"count_if({IS_RUSHER_SQL}) as n_rushers"
    )
    return (
        nullify_non_finite(df)
        .groupBy(*keys, "team")
        .agg(*count_aggs, *motion_total_aggs(), *rusher_aggs)
    )


def add_team_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``aggregate_team_totals`` results from separate batches into one row per snapshot and team."""
    value_columns = (name for name in totals.columns if name not in (*keys, "team"))
    merge_aggs = (
        F.expr(f"{'max' if name.startswith('rusher_') else 'sum'}({name}) as {name}")
        for name in value_columns
    )
    return totals.groupBy(*keys, "team").agg(*merge_aggs)


def rollup_team_totals(
    totals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up team totals for each snapshot with exactly one rusher row. ``aggregates`` may use ``is_on_offense``."""
    rusher_aggs = (
        F.max(name).alias(name) for name in totals.columns if name.startswith("rusher_")
    )
    with_sides_df = totals.selectExpr(
        "*", "if(n_rushers > 0 and team is not null, 1, 0) as is_on_offense"
    )
    snapshots_df = with_sides_df.groupBy(*keys).agg(
        F.expr("sum(n_rushers) as _rushers"), *rusher_aggs, *aggregates
    )
    return snapshots_df.filter("_rushers = 1").drop("_rushers")


def summarize_side_motion(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each side's row count and mean motion, plus the rusher's speed, from ``aggregate_team_totals`` output."""
    count_aggs = (
        F.expr(f"{side_total_sql('n_rows', side)} as {side}_rows")
        for side in SIDE_PREDICATES
    )
    snapshots_df = rollup_team_totals(
        totals, keys, *count_aggs, *side_motion_mean_aggs()
    )
    return snapshots_df.select(
        *keys, "offense_rows", "defense_rows", "rusher_speed", *SIDE_MEAN_COLUMNS
    )
