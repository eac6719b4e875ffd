"""Row-by-row cleaning of tracking rows. Each step is a projection, so unused columns cost nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import FIELD_LENGTH, FIELD_WIDTH, FORMATIONS
from playcast.functions import field, labels
from playcast.functions.numbers import finite_or_null, indicator
from playcast.operators.grouping import repartition_small_scan
from playcast.operators.lookups import Lookup, Lookups
from playcast.operators.sides import IS_RUSHER_SQL, get_rusher_teams, with_sides
from playcast.sources import schemas

TEAM_COLUMNS = ("possession_team", "home_team", "visitor_team")
PERSONNEL_COLUMNS = ("offense_personnel", "defense_personnel", "defenders_in_box")
ROLE_FLAGS = ("home_possession", "home_field", "is_rusher", "to_right", "to_left")
FORMATION_FLAGS = tuple(f"formation_{name.lower()}" for name in FORMATIONS)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Turn NaN and infinite measurements into null."""
    present = set(rows.columns)
    measured = schemas.column_names_by_type(schemas.TRACKING, "double")
    return rows.withColumns(
        {name: finite_or_null(name) for name in measured if name in present}
    )


def with_stadium(rows: DataFrame) -> DataFrame:
    """Add ``stadium_label`` and its class ``stadium_type_clean``."""
    labelled = rows.withColumn("stadium_label", labels.stadium_label("stadium_type"))
    return labelled.withColumn(
        "stadium_type_clean", labels.stadium_class("stadium_label")
    )


def with_weather(rows: DataFrame) -> DataFrame:
    """Add ``weather_score``. Notes can be long, so each is lower-cased once, in a step of its own."""
    lowered = rows.withColumn("_note", F.lower("game_weather"))
    return lowered.withColumn("weather_score", labels.weather_score("_note")).drop(
        "_note"
    )


def with_surface(rows: DataFrame, surfaces: Lookup) -> DataFrame:
    """Add the ``surface`` listed for the turf's exact spelling, and the flag ``turf_natural``."""
    return surfaces.translate(rows, {"surface": "turf"}).withColumn(
        "turf_natural", indicator("surface = 'Natural'")
    )


def with_wind_speed(rows: DataFrame) -> DataFrame:
    """Add ``wind_speed_clean``."""
    read = rows.withColumn("_reading", labels.wind_reading("wind_speed"))
    return read.withColumn("wind_speed_clean", labels.wind_mph("_reading")).drop(
        "_reading"
    )


def with_wind_direction(rows: DataFrame) -> DataFrame:
    """Add the ``compass`` letters and their bearing ``wind_direction_clean``."""
    lettered = rows.withColumn("compass", labels.compass_letters("wind_direction"))
    return lettered.withColumn("wind_direction_clean", labels.compass_angle("compass"))


def with_clock(rows: DataFrame) -> DataFrame:
    """Add ``clock_seconds``."""
    return rows.withColumn("clock_seconds", labels.clock_seconds("game_clock"))


def with_game_conditions(rows: DataFrame, surfaces: Lookup) -> DataFrame:
    """Add the numbers behind all hand-typed play columns: stadium, weather, surface, wind and clock."""
    for step in (
        with_stadium,
        with_weather,
        with_wind_speed,
        with_wind_direction,
        with_clock,
    ):
        rows = step(rows)
    return with_surface(rows, surfaces)


def with_build(rows: DataFrame) -> DataFrame:
    """Add ``height_inches`` and ``bmi``."""
    measured = rows.withColumn("height_inches", labels.height_inches("player_height"))
    return measured.withColumn(
        "bmi", labels.body_mass_index("player_weight", "height_inches")
    )


def normalize_team_codes(rows: DataFrame, team_codes: Lookup) -> DataFrame:
    """Bring the possession, home and visitor codes to one spelling. Unknown codes become null."""
    present = set(rows.columns)
    return team_codes.translate(
        rows, {name: name for name in TEAM_COLUMNS if name in present}
    )


def with_direction(rows: DataFrame) -> DataFrame:
    """Add the flags ``to_right`` and ``to_left``. An unreadable direction sets neither."""
    return rows.withColumns(
        {f"to_{way}": labels.says("play_direction", way) for way in ("right", "left")}
    )


def with_home_flags(rows: DataFrame, team_codes: Lookup) -> DataFrame:
    """Recode the teams, then flag whether the home team has the ball and whether the ball is in its half."""
    return normalize_team_codes(rows, team_codes).withColumns(
        {
            "home_possession": indicator("possession_team = home_team"),
            "home_field": indicator("field_position = home_team"),
        }
    )


def with_roles(rows: DataFrame, team_codes: Lookup) -> DataFrame:
    """Add the home flags, the direction flags and ``is_rusher``."""
    return with_direction(with_home_flags(rows, team_codes)).withColumn(
        "is_rusher", indicator(IS_RUSHER_SQL)
    )


def with_yards_left(flagged: DataFrame) -> DataFrame:
    """Add ``yards_left`` from ``home_field`` and ``to_right``. By convention the home half is the left one."""
    toward_near_goal = F.expr("home_field != to_right")
    return flagged.withColumn(
        "yards_left", field.yards_from_goal_line(F.col("yard_line"), toward_near_goal)
    )


def drop_impossible_outcomes(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``yards`` would not fit into ``yards_left``. Unlabelled rows all stay."""
    return (
        rows.filter(field.fits_on_field(F.col("yards"), F.col("yards_left")))
        if "yards" in rows.columns
        else rows
    )


def with_scrimmage_line(rows: DataFrame) -> DataFrame:
    """Add ``yard_line_std``, the line of scrimmage counted from the offense's own goal line."""
    own_half = F.expr("coalesce(field_position, '') = possession_team")
    return rows.withColumn(
        "yard_line_std", field.yards_from_goal_line(F.col("yard_line"), own_half)
    )


def with_standardized_coordinates(directed: DataFrame) -> DataFrame:
    """Add places and headings in the frame where the offense runs to the right.

    Takes finite numbers and ``to_left``. Adds ``yard_line_std``, ``x_std``, ``y_std``, ``dir_rad``,
    ``dir_std`` and ``x_rel``, which keeps the ten yards of the end zone as a constant offset.
    """
    leftward = F.expr("to_left = 1")
    placed = with_scrimmage_line(directed).withColumns(
        {
            "x_std": field.mirror_coordinate(F.col("x"), FIELD_LENGTH, leftward),
            "y_std": field.mirror_coordinate(F.col("y"), FIELD_WIDTH, leftward),
            "dir_rad": field.heading_radians(F.col("heading")),
        }
    )
    return placed.withColumns(
        {
            "x_rel": F.expr("x_std - yard_line_std"),
            "dir_std": field.reverse_angle(F.col("dir_rad"), leftward),
        }
    )


def with_formation_flags(rows: DataFrame) -> DataFrame:
    """Add one 0/1 column per known formation, whichever of them occur."""
    flags = (
        f"if(offense_formation = '{name}', 1, 0) as {column}"
        for name, column in zip(FORMATIONS, FORMATION_FLAGS)
    )
    return rows.selectExpr("*", *flags)


def clean_field_positions(rows: DataFrame, team_codes: Lookup) -> DataFrame:
    """The cheap part of cleaning: roles, yards left and the standard frame, without impossible outcomes."""
    flagged = with_roles(nullify_non_finite(rows), team_codes)
    return with_standardized_coordinates(
        drop_impossible_outcomes(with_yards_left(flagged))
    )


def clean_players(rows: DataFrame, keys: Sequence[str], lookups: Lookups) -> DataFrame:
    """Every cleaning step, on the snapshots of a stored table that have exactly one rusher row.

    Rusher rows are counted before impossible outcomes are dropped, and the join comes first so that
    a shuffle, if there is one, does not carry the derived columns.
    """
    placed = clean_field_positions(
        with_sides(repartition_small_scan(rows), keys, get_rusher_teams(rows, keys)),
        lookups.team_codes,
    )
    return with_formation_flags(
        with_build(with_game_conditions(placed, lookups.surfaces))
    )


def build_player_table(
    rows: DataFrame, keys: Sequence[str], lookups: Lookups
) -> DataFrame:
    """``clean_players`` in its stored layout: raw values in groups, then what was derived from them."""
    clean = clean_players(rows, keys, lookups)
    return clean.selectExpr(
        *keys,
        "player_id",
        "team",
        "player_position",
        "struct(x, y, heading, player_weight) as raw_player",
        "speed",
        "accel",
        "struct(rusher_id, game_clock, field_position, yard_line, play_direction) as raw_play",
        "struct(season, game_week, game_quarter, down, distance, home_score, visitor_score) as situation",
        "home_team",
        "visitor_team",
        "possession_team",
        f"struct({', '.join(PERSONNEL_COLUMNS)}) as personnel",
        "struct(stadium_type, turf, game_weather, wind_speed, wind_direction) as raw_conditions",
        "temperature",
        "humidity",
        *(["yards"] if "yards" in clean.columns else []),
        "stadium_type_clean",
        "weather_score",
        "turf_natural",
        "wind_speed_clean",
        "wind_direction_clean",
        "clock_seconds",
        "height_inches",
        "bmi",
        *ROLE_FLAGS,
        "rusher_team",
        "is_on_offense",
        "yards_left",
        "yard_line_std",
        "x_std",
        "y_std",
        "dir_rad",
        "dir_std",
        f"array({', '.join(FORMATION_FLAGS)}) as formation",
    )
