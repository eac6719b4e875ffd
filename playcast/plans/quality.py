"""Data quality queries for the history and the feed."""

from pyspark.sql import DataFrame, SparkSession

from playcast.operators import audits, cleaning, sides
from playcast.plans.common import build_lookups
from playcast.session import query
from playcast.sources import schemas
from playcast.sources.inputs import Inputs


@query
def validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each play has 22 distinct players, two complete sides, one rusher and consistent rows."""
    return audits.audit_plays(Inputs(spark, data_dir).tracking)


@query
def unusable_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed deliveries excluded from scoring, with the reason, so that they can be resent."""
    return sides.find_invalid_snapshots(
        Inputs(spark, data_dir).feed, schemas.DELIVERY_KEY
    )


@query
def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that cleaning does not recognize, to show which rules and lookups need extending."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unrecognized_values(inputs.tracking, build_lookups(inputs))


@query
def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's formations, positions and teams that are absent from the history and so ignored by models."""
    inputs = Inputs(spark, data_dir)
    columns = ["offense_formation", "player_position", *cleaning.TEAM_COLUMNS]
    return audits.find_new_categories(inputs.feed, inputs.tracking, columns)


@query
def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of speed, acceleration and BMI by position, to help detect bad measurements."""
    with_position_df = Inputs(spark, data_dir).tracking.filter(
        "player_position is not null"
    )
    players_df = cleaning.with_build(cleaning.nullify_non_finite(with_position_df))
    return audits.estimate_quantiles(
        players_df, "player_position", ["speed", "accel", "bmi"]
    )


@query
def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID and string column by season, to find one-hot encoding candidates."""
    columns = schemas.column_names_by_type(schemas.TRACKING, "bigint", "string")
    return audits.estimate_distinct_counts(
        Inputs(spark, data_dir).tracking, "season", columns
    )
