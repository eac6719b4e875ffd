"""Late-arriving play results: select the latest result per play and use it to label feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.field import has_yard_bin
from playcast.operators.grouping import join_skewed, latest_per_key
from playcast.sources import schemas
from playcast.sources.folders import materialize
from playcast.sources.schemas import DELIVERY_KEY, PLAY_KEY


def current_results(results: DataFrame) -> DataFrame:
    """Return the result with the highest ``result_id`` for each play, regardless of arrival order."""
    return latest_per_key(results, PLAY_KEY, "result_id")


def get_ground_truth(results: DataFrame) -> DataFrame:
    """Return ``play_id`` and ``yards``, excluding plays whose current result is void (has no yard bin)."""
    return (
        current_results(results)
        .filter(has_yard_bin(F.col("yards")))
        .select("play_id", "yards")
    )


def get_latest_situation(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the minimum of each column within each play's latest delivery."""
    deliveries_df = feed_df.groupBy(*DELIVERY_KEY).agg(
        *(F.min(name).alias(name) for name in columns)
    )
    return latest_per_key(deliveries_df, PLAY_KEY, "batch_id").drop("batch_id")


def upsert_labelled_plays(
    history_df: DataFrame, feed_df: DataFrame, results: DataFrame
) -> DataFrame:
    """Upsert feed plays that have a ground-truth label into the history, replacing their existing rows.

    Each play uses its latest delivery, unchanged except for ``yards``. ``origin`` marks rows as ``feed``
    or ``history``. The upsert is idempotent.
    """
    latest_batches_df = feed_df.groupBy("play_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    labels_df = materialize(
        latest_batches_df.join(get_ground_truth(results), "play_id")
    )
    incoming_df = join_skewed(feed_df, labels_df, DELIVERY_KEY).selectExpr(
        *schemas.TRACKING, "'feed' as origin"
    )
    unchanged_df = join_skewed(
        history_df, labels_df.select("play_id"), PLAY_KEY, "left_anti"
    )
    origin_sql = "origin" if "origin" in history_df.columns else "'history' as origin"
    return unchanged_df.selectExpr(*schemas.TRACKING, origin_sql).unionByName(
        incoming_df
    )
