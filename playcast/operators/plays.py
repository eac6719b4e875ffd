"""Aggregate player rows into one wide row per snapshot.

The play table is built from two narrow aggregations over mostly different columns, joined at the end:

* measurements are aggregated per side and position, so only a few rows per snapshot are pivoted;
* play columns are deduplicated first, so text is cleaned once per snapshot
  rather than once per player.

Raw rows are joined to their rusher's team with a skew join, and every later step partially aggregates
before it shuffles, so an oversized snapshot does not end up in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import POSITION_METRICS, RUN_POSITIONS, SIDES
from playcast.functions.text import position_in_list
from playcast.operators import cleaning
from playcast.operators.cleaning import FORMATION_FLAGS, PERSONNEL_COLUMNS
from playcast.operators.grouping import join_in_blocks
from playcast.operators.lookups import Lookup, Lookups
from playcast.operators.motion import (
    SIDE_MEAN_COLUMNS,
    motion_total_aggs,
    side_motion_mean_aggs,
)
from playcast.operators.sides import (
    IS_RUSHER_SQL,
    SIDE_PREDICATES,
    get_rusher_teams,
    side_name,
    with_sides,
)
from playcast.sources import schemas

CONTEXT_COLUMNS = (
    "season",
    "game_week",
    "game_quarter",
    "down",
    "distance",
    "temperature",
    "humidity",
    "stadium_type_clean",
    "weather_score",
    "turf_natural",
    "wind_speed_clean",
    "wind_direction_clean",
    "yards_left",
    "clock_seconds",
    "yard_line_std",
)
SIDE_COLUMNS = ("score", "team_code", *PERSONNEL_COLUMNS)
RUSHER_COLUMNS = {
    "rusher_x_rel": "x_rel",
    "rusher_y_std": "y_std",
    "rusher_speed": "speed",
    "rusher_accel": "accel",
    "rusher_position": "player_position",
}

_PIVOT_CELLS = [
    (side, metric, position)
    for side in SIDES
    for metric in POSITION_METRICS
    for position in RUN_POSITIONS[side]
]

# Maps each array column of the play table to the flattened column names of its elements.
ARRAY_ELEMENT_COLUMNS = {
    "position_pivot": [
        f"{side}_{metric}_{position.lower()}" for side, metric, position in _PIVOT_CELLS
    ],
    **{
        f"{side}_formation": [f"{side}_{name}" for name in FORMATION_FLAGS]
        for side in SIDES
    },
}


def get_distinct_contexts(
    df: DataFrame, keys: Sequence[str], lookups: Lookups
) -> DataFrame:
    """Return the distinct combinations of cleaned context columns and ``yards`` for each labelled snapshot.

    The raw columns are deduplicated first, so their text is cleaned once per snapshot.
    """
    unused_columns = (
        "rusher_id",
        "visitor_team",
        "home_score",
        "visitor_score",
        "offense_formation",
        *PERSONNEL_COLUMNS,
    )
    raw_df = df.selectExpr(
        *keys, *(name for name in schemas.PLAY_COLUMNS if name not in unused_columns)
    ).distinct()
    flagged_df = cleaning.with_home_flags(
        cleaning.with_direction(cleaning.nullify_non_finite(raw_df)), lookups.team_codes
    )
    clean_df = cleaning.with_game_conditions(
        cleaning.with_scrimmage_line(cleaning.with_yards_left(flagged_df)),
        lookups.surfaces,
    )
    return clean_df.selectExpr(*keys, *CONTEXT_COLUMNS, "yards").distinct()


def with_team_score_and_code(df: DataFrame) -> DataFrame:
    """Add the ``score`` and ``team_code`` of the row's team, defaulting to 0 and empty if it is neither home nor away."""
    return df.selectExpr(
        "*",
        "case team when 'home' then home_score when 'away' then visitor_score else 0 end as score",
        "case team when 'home' then home_team when 'away' then visitor_team else '' end as team_code",
    )


def get_distinct_team_attributes(
    df: DataFrame, keys: Sequence[str], team_codes: Lookup
) -> DataFrame:
    """Return the distinct combinations of score, team code, personnel and formation flags per snapshot and side."""
    raw_columns = [
        "team",
        "home_score",
        "visitor_score",
        "home_team",
        "visitor_team",
        "offense_formation",
        *PERSONNEL_COLUMNS,
    ]
    with_sides_df = with_sides(
        df.select(*keys, *raw_columns).distinct(), keys, get_rusher_teams(df, keys)
    )
    attributes_df = cleaning.with_formation_flags(
        with_team_score_and_code(
            cleaning.normalize_team_codes(with_sides_df, team_codes)
        )
    )
    return attributes_df.select(
        *keys, side_name(), *SIDE_COLUMNS, *FORMATION_FLAGS
    ).distinct()


def join_offense_and_defense(
    attributes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each snapshot's offense rows to its defense rows, prefixing column names with the side.

    ``attributes_df`` is scanned several times, so pass a materialized DataFrame.
    """
    columns = [name for name in attributes_df.columns if name not in (*keys, "side")]
    offense_df, defense_df = (
        attributes_df.filter(F.col("side") == side).selectExpr(
            *keys, *(f"{name} as {side}_{name}" for name in columns)
        )
        for side in SIDES
    )
    return join_in_blocks(offense_df, defense_df, keys)


def pivot_positions(players_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``position_pivot`` and per-side mean motion for each snapshot that has both sides.

    Positions not in ``RUN_POSITIONS`` share slot 0 and only contribute to the side means, so a snapshot
    has at most one row per listed position, plus two, by the time it is pivoted.
    """
    offense_slot, defense_slot = (
        position_in_list("player_position", RUN_POSITIONS[side]) for side in SIDES
    )
    slot = F.when(F.expr(SIDE_PREDICATES["offense"]), offense_slot).otherwise(
        defense_slot
    )
    means_sql = ", ".join(f"avg({metric}) as {metric}" for metric in POSITION_METRICS)
    slots_df = players_df.groupBy(*keys, "is_on_offense", slot.alias("slot")).agg(
        F.expr(f"struct({means_sql}) as means"), *motion_total_aggs()
    )
    slot_map_aggs = (
        F.expr(
            f"map_from_entries(collect_list(struct(slot, means)) filter (where {predicate})) as {side}"
        )
        for side, predicate in SIDE_PREDICATES.items()
    )
    snapshots_df = slots_df.groupBy(*keys).agg(*slot_map_aggs, *side_motion_mean_aggs())
    cells_sql = ", ".join(
        f"{side}[{RUN_POSITIONS[side].index(position) + 1}].{metric}"
        for side, metric, position in _PIVOT_CELLS
    )
    both_sides_df = snapshots_df.filter("size(offense) > 0 and size(defense) > 0")
    return both_sides_df.selectExpr(
        *keys, f"array({cells_sql}) as position_pivot", *SIDE_MEAN_COLUMNS
    )


def _clean_versions(df: DataFrame, keys: Sequence[str], lookups: Lookups) -> DataFrame:
    """Return one cleaned row per snapshot, team and version (distinct combination of play column values).

    Home and away rows are merged before cleaning and exploded again afterwards. A version that includes
    the rusher row carries that row's measurements; other versions carry nulls.
    """
    existing_columns = set(df.columns)
    group_columns = [
        *keys,
        *(name for name in schemas.PLAY_COLUMNS if name in existing_columns),
    ]
    rusher_columns = [
        "player_id",
        *schemas.column_names_by_type(schemas.PLAYER_COLUMNS, "double"),
    ]
    versions_df = df.groupBy(
        *group_columns, F.expr("if(team = 'away', 'home', team) as other_team")
    ).agg(
        F.expr("any(team <=> 'away') as has_away"),
        F.expr("every(team <=> 'away') as only_away"),
        *(
            F.expr(f"max({name}) filter (where {IS_RUSHER_SQL}) as {name}")
            for name in rusher_columns
        ),
    )
    clean_df = cleaning.with_game_conditions(
        cleaning.clean_field_positions(versions_df, lookups.team_codes),
        lookups.surfaces,
    )
    teams_sql = "if(only_away, array('away'), if(has_away, array('away', other_team), array(other_team)))"
    return with_team_score_and_code(
        cleaning.with_formation_flags(clean_df).selectExpr(
            "*", f"explode_outer({teams_sql}) as team"
        )
    )


def _side_min_exprs(side: str) -> list[str]:
    def min_sql(column: str) -> str:
        return f"min(if({SIDE_PREDICATES[side]}, {column}, null))"

    formation_sql = (
        f"array({', '.join(map(min_sql, FORMATION_FLAGS))}) as {side}_formation"
    )
    return [
        *(f"{min_sql(name)} as {side}_{name}" for name in SIDE_COLUMNS),
        formation_sql,
    ]


def build_play_table(df: DataFrame, keys: Sequence[str], lookups: Lookups) -> DataFrame:
    """Aggregate raw tracking rows into one row per snapshot that has exactly one rusher row and both sides.

    Labelled input keeps ``yards``, and rows with impossible outcomes are dropped first. Conflicting values
    within a snapshot resolve to the minimum, so the result does not depend on row order.
    """
    players_df = cleaning.with_build(
        cleaning.clean_field_positions(df, lookups.team_codes)
    )
    rushers_df = get_rusher_teams(df, keys, "player_position")
    measurements_df = pivot_positions(
        with_sides(players_df, keys, rushers_df.drop("player_position")), keys
    )

    versions_df = with_sides(_clean_versions(df, keys, lookups), keys, rushers_df)
    play_columns = [*(["yards"] if "yards" in df.columns else []), *CONTEXT_COLUMNS]
    aggregates = [
        "max(is_rusher) as has_rusher",
        *(f"min({name}) as {name}" for name in play_columns),
        *(min_expr for side in SIDES for min_expr in _side_min_exprs(side)),
        *(
            f"min(if(is_rusher = 1, {source}, null)) as {name}"
            for name, source in RUSHER_COLUMNS.items()
        ),
    ]
    context_df = (
        versions_df.groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .filter("has_rusher = 1")
    )

    team_columns = [
        f"{side}_{name}" for side in SIDES for name in (*SIDE_COLUMNS, "formation")
    ]
    plays_df = context_df.join(measurements_df, list(keys))
    return plays_df.selectExpr(
        *keys,
        *play_columns,
        "position_pivot",
        *SIDE_MEAN_COLUMNS,
        *team_columns,
        *RUSHER_COLUMNS,
    )


def flatten_array_columns(plays_df: DataFrame) -> DataFrame:
    """Flatten the play table to its storage layout, with one named column per array element."""
    exprs = []
    for name in plays_df.columns:
        elements = enumerate(ARRAY_ELEMENT_COLUMNS.get(name, ()))
        exprs += [f"{name}[{index}] as {element}" for index, element in elements] or [
            name
        ]
    return plays_df.selectExpr(*exprs)


def nest_array_columns(flat_plays_df: DataFrame) -> DataFrame:
    """Rebuild the array columns of a flat play table. The inverse of ``flatten_array_columns``."""
    array_exprs = {
        element: f"array({', '.join(elements)}) as {name}"
        for name, elements in ARRAY_ELEMENT_COLUMNS.items()
        for element in elements
    }
    return flat_plays_df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in flat_plays_df.columns)
    )
