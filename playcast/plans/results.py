"""Queries that update stored tables with the results of the feed's plays."""

from pyspark.sql import DataFrame, SparkSession

from playcast.jobs import ingest
from playcast.session import query
from playcast.sources.folders import make_unique_path
from playcast.sources.inputs import Inputs


@query
def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge results, revisions and voids, one load at a time, into a table of each play's current result."""
    return ingest.backfill_results(
        Inputs(spark, data_dir).results, make_unique_path(spark, "results")
    )


@query
def merge_labelled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed plays that have a result into a new copy of the history."""
    inputs = Inputs(spark, data_dir)
    return ingest.upsert_history(
        inputs.tracking, inputs.feed, inputs.results, make_unique_path(spark, "history")
    )
