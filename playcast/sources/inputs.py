"""Readers for the input tables in a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playcast.sources import schemas


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return read_parquet(self.spark, self.path(name), columns)

    @property
    def tracking(self) -> DataFrame:
        """Labelled historical data, with one row per player and play."""
        return self._read("tracking", schemas.TRACKING)

    @property
    def feed(self) -> DataFrame:
        """Unlabelled plays to forecast, in deliveries that may duplicate or correct earlier ones."""
        return self._read("tracking_feed", schemas.TRACKING_FEED)

    @property
    def export_lines(self) -> DataFrame:
        """Archived CSV exports of labelled plays, one row per raw line."""
        return self._read("tracking_csv", schemas.EXPORT_LINES)

    @property
    def results(self) -> DataFrame:
        """Yards gained on the feed's plays, including revised and voided results."""
        return self._read("play_results", schemas.PLAY_RESULTS)

    @property
    def forecasts(self) -> DataFrame:
        """Per-yard probabilities published by external models for the feed's plays."""
        return self._read("model_forecasts", schemas.MODEL_FORECASTS)

    @property
    def team_aliases(self) -> DataFrame:
        """Lookup table mapping team aliases to canonical team codes."""
        return self._read("team_aliases", schemas.TEAM_ALIASES)

    @property
    def turf_types(self) -> DataFrame:
        """Lookup table mapping known turf names to playing surfaces."""
        return self._read("turf_types", schemas.TURF_TYPES)
