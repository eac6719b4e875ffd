"""Queries on the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from playcast.jobs import ingest, scoring
from playcast.operators.grouping import repartition_small_scan
from playcast.plans.common import empty_if_too_few_plays
from playcast.session import query
from playcast.sources import exports, headers
from playcast.sources.folders import make_unique_path, scratch_folder
from playcast.sources.inputs import Inputs


@query
def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed tracking table and quarantine invalid lines alongside it."""
    with scratch_folder(spark, "exports") as csv_path:
        exports.restore_export_files(Inputs(spark, data_dir).export_lines, csv_path)
        return ingest.load_exports(
            exports.read_export_files(spark, csv_path, "\n"),
            make_unique_path(spark, "loaded"),
        )


@query
def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports whose column order or count may differ, mapping columns by each file's header."""
    with scratch_folder(spark, "exports") as csv_path:
        headers.restore_with_headers(Inputs(spark, data_dir).export_lines, csv_path)
        lines_df = exports.read_export_files(spark, csv_path, "\n")
        return ingest.load_exports_by_header(
            lines_df, make_unique_path(spark, "loaded")
        )


@query
@empty_if_too_few_plays("play_id bigint, cdf array<double>")
def forecast_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: train the ensemble on the CSV exports and publish a forecast file for the feed."""
    inputs = Inputs(spark, data_dir)
    with scratch_folder(spark, "exports") as csv_path:
        exports.restore_export_files(inputs.export_lines, csv_path)
        feed_path = inputs.path("tracking_feed")
        output_path = make_unique_path(spark, "run")
        return scoring.train_and_forecast(
            spark, csv_path, feed_path, data_dir, output_path, line_end="\n"
        )


@query
def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by validation status, so that every line is accounted for."""
    return exports.count_lines_by_status(
        repartition_small_scan(Inputs(spark, data_dir).export_lines)
    )


@query
def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export lines that a load would quarantine, with the reason, so they can be fixed upstream."""
    return exports.get_rejected_lines(
        repartition_small_scan(Inputs(spark, data_dir).export_lines)
    )


@query
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each export column and report its value counts by type."""
    return exports.infer_types(
        repartition_small_scan(Inputs(spark, data_dir).export_lines)
    )
