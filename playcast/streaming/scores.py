"""Streaming job that incrementally updates each model's daily score as play results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.field import has_yard_bin
from playcast.functions.numbers import count_below
from playcast.operators.forecasts import score
from playcast.operators.grouping import join_skewed
from playcast.operators.results import current_results
from playcast.sources import schemas
from playcast.sources.folders import materialize, scratch_folder
from playcast.sources.inputs import read_parquet
from playcast.sources.tables import MergedTable, PartitionedTable, VersionLog
from playcast.streaming.base import BatchwiseJob

_RANGE_PARTITION_SCHEMA = {"play_range": "int"}


class _RangePartitionedForecasts:
    """A stored copy of the forecasts, range-partitioned by ``play_id`` into partitions of roughly equal size."""

    def __init__(self, forecasts: DataFrame, path: str, rows_per_range: int):
        spark = forecasts.sparkSession
        versions = VersionLog(spark, path)
        if not versions.committed():
            num_ranges = forecasts.count() // rows_per_range + 1
            quantiles = F.percentile_approx(
                "play_id",
                [(i + 1) / num_ranges for i in range(num_ranges)],
                100 * num_ranges,
            )
            with versions.publish() as folder:
                forecasts.select(quantiles.alias("ends")).write.parquet(
                    f"{folder}/ranges"
                )
                self._ends = self._read_ends(spark, folder)
                partitioned_df = self.with_range(forecasts).hint(
                    "rebalance", *_RANGE_PARTITION_SCHEMA
                )
                partitioned_df.write.partitionBy(*_RANGE_PARTITION_SCHEMA).parquet(
                    f"{folder}/rows"
                )
        self._ends = self._read_ends(spark, versions.newest())
        self.rows = read_parquet(
            spark,
            f"{versions.newest()}/rows",
            {**schemas.MODEL_FORECASTS, **_RANGE_PARTITION_SCHEMA},
        )

    @staticmethod
    def _read_ends(spark: SparkSession, folder: str) -> list[int]:
        return (
            read_parquet(spark, f"{folder}/ranges", {"ends": "array<bigint>"})
            .first()
            .ends
            or []
        )

    def with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn("play_range", count_below(self._ends, F.col("play_id")))


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    grouped = totals.groupBy("model_name", "result_date")
    return grouped.agg(
        F.sum("plays").alias("plays"), F.sum("crps_sum").alias("crps_sum")
    )


class DailyScores(BatchwiseJob):
    """Scores static forecasts as results arrive and maintains totals per model and day in ``<output>/daily``.

    ``<output>/results`` stores each play's current result. A micro-batch scores only new results and the
    ones they supersede, subtracting the latter from the totals. Sums are stored as decimals, so a revised
    or voided result is retracted exactly.

    The first run copies the forecasts to ``<output>/forecasts``. Forecasts and results are range-partitioned by
    ``play_id``, which increases over time, and each micro-batch reads only the partitions its results belong to.
    """

    columns = schemas.PLAY_RESULTS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        forecasts: DataFrame,
        forecasts_per_range: int = 250_000,
    ):
        super().__init__(spark, output)
        self.forecasts = _RangePartitionedForecasts(
            forecasts, f"{output}/forecasts", forecasts_per_range
        )
        schema = schemas.to_ddl({**schemas.PLAY_RESULTS, **_RANGE_PARTITION_SCHEMA})
        self.results = PartitionedTable(
            spark, f"{output}/results", current_results, schema
        )
        self.daily = MergedTable(spark, f"{output}/daily", _sum_daily_totals)

    def _changes(self, incoming_df: DataFrame, range_ids: list[int]) -> DataFrame:
        """Return a changelog of valid results: ``sign`` is 1 for newly current results and -1 for retractions."""
        existing_df = (
            self.results.read_partitions(range_ids)
            if self.results.exists()
            else incoming_df.limit(0)
        )
        before_df = current_results(
            join_skewed(existing_df, incoming_df, schemas.PLAY_KEY, "left_semi")
        )
        after_df = current_results(before_df.unionByName(incoming_df))
        signed_df = after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )
        grouped = signed_df.groupBy(
            "play_id", "yards", F.expr("cast(received_at as date) as result_date")
        )
        return grouped.agg(F.sum("sign").alias("sign")).filter(
            has_yard_bin(F.col("yards")) & F.expr("sign != 0")
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        batch_df = self.forecasts.with_range(batch_df)
        range_ids = [
            range_id
            for (range_id,) in batch_df.select("play_range").distinct().collect()
        ]
        forecasts = self.forecasts.rows.filter(F.col("play_range").isin(range_ids))
        # Commit the totals first: if the job fails between the two merges, the replayed micro-batch skips them.
        with scratch_folder(self.spark, "changes") as scratch_dir:
            scores = score(
                forecasts,
                materialize(
                    self._changes(current_results(batch_df), range_ids), scratch_dir
                ),
            )
            totals = scores.selectExpr(
                "*", "sign as plays", "cast(sign * crps as decimal(38, 22)) as crps_sum"
            )
            self.daily.merge(totals, load_id)
        self.results.merge(batch_df, load_id)

    def result(self) -> DataFrame:
        daily_df = self.daily.read().filter("plays > 0")
        return daily_df.selectExpr(
            "model_name", "result_date", "plays", "double(crps_sum) / plays as crps"
        )
