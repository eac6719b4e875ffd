"""Jobs that build feature tables from raw tracking data. Rerunning a job publishes a new version of its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.distributions import point_mass
from playcast.functions.field import has_yard_bin
from playcast.operators import cleaning, sides
from playcast.operators.folds import DEFAULT_NUM_FOLDS
from playcast.operators.lookups import Lookups
from playcast.operators.matrix import TrainingMatrix
from playcast.operators.plays import build_play_table, flatten_array_columns
from playcast.sources.folders import cached, materialize, scratch_folder
from playcast.sources.schemas import PLAY_KEY
from playcast.sources.tables import VersionLog, overwrite_table


def write_players(tracking_df: DataFrame, lookups: Lookups, path: str) -> DataFrame:
    """Publish the cleaned ``players`` table and the lookups used to clean it as one version, and return the table."""
    with VersionLog(tracking_df.sparkSession, path).publish() as version_dir:
        return materialize(
            cleaning.build_player_table(
                tracking_df, PLAY_KEY, lookups.save(version_dir)
            ),
            f"{version_dir}/players",
        )


def write_sides(
    tracking_df: DataFrame, columns: Sequence[str], output: str
) -> dict[str, DataFrame]:
    """Publish ``<output>/offense`` and ``<output>/defense``, and return them keyed by side."""
    with_sides_df = cleaning.nullify_non_finite(sides.with_sides(tracking_df, PLAY_KEY))
    with cached(with_sides_df.select("is_on_offense", *columns)) as players_df:
        return {
            side: overwrite_table(df, f"{output}/{side}")
            for side, df in sides.split_by_side(players_df, columns).items()
        }


def write_plays(tracking_df: DataFrame, lookups: Lookups, path: str) -> DataFrame:
    """Publish and return the play table, with arrays flattened into scalar columns."""
    return overwrite_table(
        flatten_array_columns(build_play_table(tracking_df, PLAY_KEY, lookups)), path
    )


def materialize_training_plays(
    tracking_df: DataFrame, lookups: Lookups, path: str | None = None
) -> DataFrame:
    """Materialize the flattened play table for reuse, keeping only plays whose yardage falls in a yard bin."""
    plays_df = build_play_table(tracking_df, PLAY_KEY, lookups).filter(
        has_yard_bin(F.col("yards"))
    )
    return materialize(flatten_array_columns(plays_df), path)


def write_training_matrix(
    tracking_df: DataFrame,
    lookups: Lookups,
    path: str,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Publish the training ``matrix`` (folds, scaled features and targets), lookups and encoder as one version."""
    spark = tracking_df.sparkSession
    with VersionLog(spark, path).publish() as version_dir, scratch_folder(
        spark, "plays"
    ) as scratch_dir:
        matrix = TrainingMatrix.fit(
            materialize_training_plays(
                tracking_df, lookups.save(version_dir), scratch_dir
            ),
            num_folds,
        )
        matrix.encoder.save(spark, version_dir)
        return materialize(
            matrix.rows.withColumn("target", point_mass(F.col("yards"))),
            f"{version_dir}/matrix",
        )
