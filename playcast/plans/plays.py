"""Queries that aggregate player rows by play, side, position and rusher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import POSITION_METRICS, SIDES
from playcast.jobs import features
from playcast.operators import cleaning, motion, outcomes, plays, sides
from playcast.plans.common import build_lookups
from playcast.session import query
from playcast.sources.folders import materialize, make_unique_path
from playcast.sources.inputs import Inputs
from playcast.sources.schemas import DELIVERY_KEY, PLAY_KEY


def _standardize_tracking(tracking: DataFrame) -> DataFrame:
    return cleaning.with_standardized_coordinates(
        cleaning.with_direction(cleaning.nullify_non_finite(tracking))
    )


def _build_player_metrics(tracking: DataFrame) -> DataFrame:
    """Return player rows with their side and all position metrics, regardless of the play's outcome."""
    players_df = cleaning.with_build(_standardize_tracking(tracking))
    return sides.with_sides(
        players_df, PLAY_KEY, sides.get_rusher_teams(tracking, PLAY_KEY)
    )


@query
def play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as one wide row per play: outcome, context, position means, teams and rusher."""
    inputs = Inputs(spark, data_dir)
    return plays.nest_array_columns(
        features.write_plays(
            inputs.tracking, build_lookups(inputs), make_unique_path(spark, "plays")
        )
    )


@query
def feed_play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``play_features`` row, without the outcome, for each valid feed delivery."""
    inputs = Inputs(spark, data_dir)
    return plays.build_play_table(inputs.feed, DELIVERY_KEY, build_lookups(inputs))


@query
def rusher_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rusher's location, motion and roster position for each play with exactly one rusher."""
    players_df = _standardize_tracking(Inputs(spark, data_dir).tracking)
    rushers_df = sides.get_single_rusher_rows(
        players_df, PLAY_KEY, list(plays.RUSHER_COLUMNS.values())
    )
    return rushers_df.toDF(*PLAY_KEY, *plays.RUSHER_COLUMNS)


@query
def distinct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``yards`` values for each play."""
    return Inputs(spark, data_dir).tracking.select("play_id", "yards").distinct()


@query
def play_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's distinct cleaned situation and outcome rows; a valid play has one."""
    inputs = Inputs(spark, data_dir)
    return plays.get_distinct_contexts(inputs.tracking, PLAY_KEY, build_lookups(inputs))


@query
def team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's score, team code, personnel and formation; a valid play has two rows."""
    inputs = Inputs(spark, data_dir)
    return plays.get_distinct_team_attributes(
        inputs.tracking, PLAY_KEY, build_lookups(inputs).team_codes
    )


@query
def pair_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play's offense and defense team context into one row."""
    return plays.join_offense_and_defense(
        materialize(team_context(spark, data_dir)), PLAY_KEY
    )


@query
def position_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the body, location and motion metrics by play, side and roster position."""
    players_df = _build_player_metrics(Inputs(spark, data_dir).tracking).filter(
        "player_position is not null"
    )
    mean_exprs = (F.avg(metric).alias(metric) for metric in POSITION_METRICS)
    return players_df.groupBy("play_id", sides.side_name(), "player_position").agg(
        F.count("*").alias("n_rows"), *mean_exprs
    )


@query
def side_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed and acceleration by play and side."""
    motion_df = motion.summarize_side_motion(
        motion.aggregate_team_totals(Inputs(spark, data_dir).tracking, PLAY_KEY),
        PLAY_KEY,
    )
    stack_args = ", ".join(
        f"'{side}', {side}_rows, {side}_mean_speed, {side}_mean_accel" for side in SIDES
    )
    unpivoted_df = motion_df.selectExpr(
        "play_id", f"stack(2, {stack_args}) as (side, n_rows, mean_speed, mean_accel)"
    )
    return unpivoted_df.filter("n_rows > 0")


@query
def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each two-sided play's position means into one array, along with each side's mean motion."""
    return plays.pivot_positions(
        _build_player_metrics(Inputs(spark, data_dir).tracking), PLAY_KEY
    )


@query
def position_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each two-sided play's position means into columns named ``<side>_<metric>_<position>``."""
    return plays.flatten_array_columns(
        player_features(spark, data_dir).select("play_id", "position_pivot")
    )


@query
def rusher_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rusher's carries, yards and speed, and the speed of the opposing defenses."""
    return outcomes.summarize_rushers(Inputs(spark, data_dir).tracking)


@query
def yards_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of yards by down and number of defenders in the box."""
    return outcomes.yards_by_situation(
        Inputs(spark, data_dir).tracking, ["down", "defenders_in_box"]
    )
