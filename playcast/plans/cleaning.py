"""Queries that clean tracking rows. Each returns one row per input row unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.text import parse_double, parse_integer, strip
from playcast.jobs import features
from playcast.operators import cleaning, sides
from playcast.operators.plays import with_team_score_and_code
from playcast.plans.common import build_lookups
from playcast.session import query
from playcast.sources.folders import make_unique_path
from playcast.sources.inputs import Inputs
from playcast.sources.schemas import DELIVERY_KEY, PLAY_KEY

_ID_COLUMNS = ("play_id", "player_id")


@query
def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write historical player rows, dropping plays with no rusher and impossible outcomes."""
    inputs = Inputs(spark, data_dir)
    return features.write_players(
        inputs.tracking, build_lookups(inputs), make_unique_path(spark, "clean")
    )


@query
def preprocess_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed delivery that has exactly one rusher row, using team codes derived from historical data."""
    inputs = Inputs(spark, data_dir)
    return cleaning.build_player_table(inputs.feed, DELIVERY_KEY, build_lookups(inputs))


@query
def classify_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stadium labels and classify them as open (1), closed (0) or unknown (-1)."""
    classified_df = cleaning.with_stadium(Inputs(spark, data_dir).tracking)
    return classified_df.select(
        *_ID_COLUMNS, "stadium_type", "stadium_label", "stadium_type_clean"
    )


@query
def score_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each weather description from 3 (indoors) to -3 (snow)."""
    return cleaning.with_weather(Inputs(spark, data_dir).tracking).select(
        *_ID_COLUMNS, "game_weather", "weather_score"
    )


@query
def recode_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw turf value to its surface and flag natural grass."""
    inputs = Inputs(spark, data_dir)
    recoded_df = cleaning.with_surface(inputs.tracking, build_lookups(inputs).surfaces)
    return recoded_df.select(*_ID_COLUMNS, "turf", "surface", "turf_natural")


@query
def reconcile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the team code lookup, then use it to normalize the possession, home and visitor codes."""
    inputs = Inputs(spark, data_dir)
    team_codes = build_lookups(inputs).team_codes.save(
        make_unique_path(spark, "team-codes")
    )
    return cleaning.normalize_team_codes(inputs.tracking, team_codes).select(
        *_ID_COLUMNS, *cleaning.TEAM_COLUMNS, "field_position"
    )


@query
def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wind speed string as a double (default -1) and as an integer (default 1)."""
    trimmed_df = Inputs(spark, data_dir).tracking.withColumn(
        "trimmed", strip(F.col("wind_speed"))
    )
    return trimmed_df.select(
        *_ID_COLUMNS,
        "wind_speed",
        F.coalesce(parse_double(F.col("trimmed")), F.lit(-1.0)).alias("as_double"),
        F.coalesce(parse_integer(F.col("trimmed")), F.lit(1)).alias("as_int"),
    )


@query
def clean_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a single wind speed from numbers, ranges and gust descriptions, defaulting to -1."""
    return cleaning.with_wind_speed(Inputs(spark, data_dir).tracking).select(
        *_ID_COLUMNS, "wind_speed", "wind_speed_clean"
    )


@query
def encode_compass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize wind directions to compass points and encode the bearing in units of 180 degrees, or -1 if unknown."""
    encoded_df = cleaning.with_wind_direction(Inputs(spark, data_dir).tracking)
    return encoded_df.select(
        *_ID_COLUMNS, "wind_direction", "compass", "wind_direction_clean"
    )


@query
def clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the game clock to seconds."""
    return cleaning.with_clock(Inputs(spark, data_dir).tracking).select(
        *_ID_COLUMNS, "game_clock", "clock_seconds"
    )


@query
def body_mass_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's height in inches and body mass index."""
    bmi_df = cleaning.with_build(Inputs(spark, data_dir).tracking)
    return bmi_df.select(
        *_ID_COLUMNS, "player_height", "player_weight", "height_inches", "bmi"
    )


@query
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wind bearings (at most 17) by row count. Each distinct raw value is cleaned only once."""
    raw_counts_df = Inputs(spark, data_dir).tracking.groupBy("wind_direction").count()
    encoded_df = cleaning.with_wind_direction(raw_counts_df)
    bearing_counts_df = encoded_df.groupBy("wind_direction_clean").agg(
        F.sum("count").alias("n_rows")
    )
    return bearing_counts_df.selectExpr(
        "row_number() over (order by n_rows desc, wind_direction_clean) as frequency_rank",
        "*",
    )


@query
def role_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag home possession, the home half of the field, the rusher and the play direction."""
    inputs = Inputs(spark, data_dir)
    return cleaning.with_roles(
        inputs.tracking, build_lookups(inputs).team_codes
    ).select(*_ID_COLUMNS, *cleaning.ROLE_FLAGS)


@query
def filter_valid_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose gain or loss is possible given the yards left on the field."""
    inputs = Inputs(spark, data_dir)
    yards_left_df = cleaning.with_yards_left(
        cleaning.with_roles(inputs.tracking, build_lookups(inputs).team_codes)
    )
    return cleaning.drop_impossible_outcomes(yards_left_df).select(
        *_ID_COLUMNS, "yard_line", "yards_left", "yards"
    )


@query
def standardize_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror leftward plays so that coordinates and headings are comparable across all plays."""
    direction_df = cleaning.with_direction(
        cleaning.nullify_non_finite(Inputs(spark, data_dir).tracking)
    )
    standardized_df = cleaning.with_standardized_coordinates(direction_df)
    return standardized_df.select(
        *_ID_COLUMNS, "yard_line_std", "x_std", "y_std", "x_rel", "dir_rad", "dir_std"
    )


@query
def side_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the score and normalized code of each player's team."""
    inputs = Inputs(spark, data_dir)
    normalized_df = cleaning.normalize_team_codes(
        inputs.tracking, build_lookups(inputs).team_codes
    )
    return with_team_score_and_code(normalized_df).select(
        *_ID_COLUMNS, "team", "score", "team_code"
    )


@query
def attach_rusher_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rusher's team and an offense flag to each player, keeping only plays with exactly one rusher row."""
    with_sides_df = sides.with_sides(Inputs(spark, data_dir).tracking, PLAY_KEY)
    return with_sides_df.select(*_ID_COLUMNS, "team", "rusher_team", "is_on_offense")


@query
def split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write offense and defense players to separate tables with prefixed columns, and return their union."""
    columns = (*_ID_COLUMNS, "team", "player_position", "x", "y", "speed", "accel")
    dfs_by_side = features.write_sides(
        Inputs(spark, data_dir).tracking, columns, make_unique_path(spark, "sides")
    )
    offense_df, defense_df = (
        df.toDF(*columns).selectExpr(f"'{side}' as side", "*")
        for side, df in dfs_by_side.items()
    )
    return offense_df.unionByName(defense_df)
