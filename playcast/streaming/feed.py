"""Streaming jobs that process feed rows regardless of arrival order or micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playcast.operators import motion
from playcast.operators.cleaning import nullify_non_finite
from playcast.operators.grouping import latest_per_key
from playcast.sources import schemas
from playcast.sources.inputs import read_parquet
from playcast.sources.schemas import DELIVERY_KEY
from playcast.sources.tables import MergedTable
from playcast.streaming.base import BatchwiseJob, StreamJob

LATE_AFTER_SECONDS = 60


class FeedArchive(StreamJob):
    """Appends every feed row, unchanged and exactly once, to the Parquet table ``<output>/feed``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.output}/feed"
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.output}/feed", self.columns)


class SideMotion(BatchwiseJob):
    """Incrementally aggregates rusher and per-side speeds for deliveries whose rows arrive separately.

    A delivery is never known to be complete, so its state could never be evicted from a state store.
    Per-team totals are stored in a table instead, where they use no executor memory.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = MergedTable(
            spark,
            f"{output}/team_totals",
            partial(motion.add_team_totals, keys=DELIVERY_KEY),
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.totals.merge(motion.aggregate_team_totals(batch_df, DELIVERY_KEY), load_id)

    def result(self) -> DataFrame:
        return motion.summarize_side_motion(self.totals.read(), DELIVERY_KEY)


class FeedHealth(StreamJob):
    """Tracks row counts, delays and missing measurements in hourly windows of ``sent_at``.

    The state is one row per hour, small enough to keep without a watermark, so late rows still update
    the correct window. A window's row count only increases, so it serves as the version column.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        keep_latest = partial(latest_per_key, keys=["hour_start"], version="n_rows")
        self.hours = MergedTable(spark, f"{output}/hours", keep_latest)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_incomplete = " or ".join(
            f"{name} is null"
            for name in schemas.column_names_by_type(schemas.PLAYER_COLUMNS, "double")
        )
        agg_exprs = (
            "count(*) as n_rows",
            f"count_if(received_at - sent_at > interval {LATE_AFTER_SECONDS} seconds) as late_rows",
            "double(cast(max(received_at - sent_at) as decimal(20, 6))) as max_delay_seconds",
            f"count_if({is_incomplete}) as incomplete_rows",
        )
        hourly_df = (
            nullify_non_finite(stream)
            .groupBy(F.window("sent_at", "1 hour"))
            .agg(*map(F.expr, agg_exprs))
        )
        update_writer = hourly_df.selectExpr(
            "window.start as hour_start", "* except (window)"
        ).writeStream.outputMode("update")
        return update_writer.foreachBatch(self._store_hours)

    def _store_hours(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.hours.merge(batch_df)
        self.clean_up()

    def result(self) -> DataFrame:
        return self.hours.read()
