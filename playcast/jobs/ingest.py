"""Ingestion jobs for CSV exports, play results and newly labelled plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.field import has_yard_bin
from playcast.operators.folds import range_bucket_index
from playcast.operators.grouping import repartition_small_scan
from playcast.operators.results import current_results, upsert_labelled_plays
from playcast.session import writing_unsorted
from playcast.sources import exports, headers, schemas
from playcast.sources.folders import (
    OwnedPaths,
    list_directory,
    materialize,
    scratch_folder,
)
from playcast.sources.tables import (
    MergedTable,
    StoredTable,
    VersionLog,
    overwrite_table,
)

# All lines are staged in a single write, which must use the tracking table's schema. Lines that are not accepted have
# no tracking values, so their quarantine fields are staged in these string columns.
_STAGING_COLUMN_MAP = {
    "file_name": "team",
    "line_text": "player_position",
    "status": "player_height",
}


def _to_staged_lines(validated_df: DataFrame, columns: list[str]) -> DataFrame:
    """Project every line onto the tracking table's ``columns`` and add an ``accepted`` flag."""
    is_accepted = F.col("status") == exports.ACCEPTED
    parsed_df = exports.with_parsed_row(validated_df).select(
        *_STAGING_COLUMN_MAP, "row.*"
    )
    overrides = {
        column: F.when(is_accepted, F.col(column)).otherwise(F.col(name))
        for name, column in _STAGING_COLUMN_MAP.items()
    }
    return parsed_df.withColumns(overrides).select(
        *columns, is_accepted.alias("accepted")
    )


def _get_quarantined_lines(staged_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``reason`` for each staged line that was rejected."""
    unaccepted_df = staged_df.filter("not accepted").select(
        *(F.col(column).alias(name) for name, column in _STAGING_COLUMN_MAP.items())
    )
    rejected_df = unaccepted_df.filter(
        F.col("status").isin(*exports.REJECTION_REASONS) & F.isnotnull("line_text")
    )
    return rejected_df.withColumnRenamed("status", "reason")


def _write_validated_lines(
    validated_df: DataFrame, columns: list[str], output: str
) -> DataFrame:
    """Validate, parse and write all lines in one pass, then move the accepted partition into the tracking table.

    Lines are staged under ``output`` because a rename cannot cross file systems.
    """
    spark = validated_df.sparkSession
    tracking_path = f"{output}/tracking"
    owned_paths = OwnedPaths(spark)
    with scratch_folder(spark, "lines", output) as staging_dir:
        accepted_dir = owned_paths.claim(f"{staging_dir}/accepted=true")
        with writing_unsorted(spark, folders=2):
            staged_df = materialize(
                _to_staged_lines(validated_df, columns),
                staging_dir,
                partition_by="accepted",
            )
        overwrite_table(_get_quarantined_lines(staged_df), f"{output}/quarantine")
        accepted_df = staged_df.filter("accepted").select(columns)
        if not list_directory(spark, accepted_dir):
            return overwrite_table(accepted_df, tracking_path)
        with VersionLog(spark, tracking_path).publish() as version_dir:
            owned_paths.move(accepted_dir, version_dir)
        return spark.read.schema(accepted_df.schema).parquet(version_dir)


def load_exports(lines: DataFrame, output: str) -> DataFrame:
    """Load export lines into ``<output>/tracking`` and return that table. Invalid lines go to ``<output>/quarantine``.

    Both tables are overwritten, so reloading the same exports is idempotent.
    """
    return _write_validated_lines(
        exports.validate_lines_by_position(lines), list(schemas.TRACKING), output
    )


def load_exports_by_header(lines: DataFrame, output: str) -> DataFrame:
    """Like ``load_exports``, but map columns using each file's header and keep ``file_name`` on each row."""
    return _write_validated_lines(
        headers.validate_lines_by_header(lines),
        ["file_name", *schemas.TRACKING],
        output,
    )


def get_results_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table that stores the current result of each play."""
    return MergedTable(spark, path, current_results)


def upsert_results(table: MergedTable, results_df: DataFrame) -> None:
    """Upsert one batch of results. Batches may overlap, be replayed or arrive out of order."""
    is_valid = F.coalesce(has_yard_bin(F.col("yards")), F.lit(False))
    table.merge(results_df.withColumn("is_valid", is_valid))


def backfill_results(
    results_df: DataFrame, path: str, num_batches: int = 3
) -> DataFrame:
    """Upsert a backlog of results in batches of similar size, oldest first, and return the table."""
    table = get_results_table(results_df.sparkSession, path)
    arrival_time = F.expr(
        "cast(received_at - timestamp_ntz'1970-01-01 00:00:00' as bigint)"
    )
    with_arrival_df = results_df.withColumn("arrival", arrival_time)
    (batch_starts,) = with_arrival_df.select(
        F.percentile_approx("arrival", [i / num_batches for i in range(num_batches)])
    ).first()
    batch_index = range_bucket_index("arrival", (batch_starts or [])[1:])
    for i in range(num_batches):
        upsert_results(table, with_arrival_df.filter(batch_index == i).drop("arrival"))
    return table.read()


def upsert_history(
    tracking_df: DataFrame, feed_df: DataFrame, results_df: DataFrame, path: str
) -> DataFrame:
    """Upsert labelled feed plays into the history table at ``path``, initializing it from ``tracking_df`` if missing."""
    table = StoredTable(tracking_df.sparkSession, path)
    history_df = repartition_small_scan(table.read() if table.exists() else tracking_df)
    return table.replace(upsert_labelled_plays(history_df, feed_df, results_df))
