"""Run playcast's jobs and queries. Locations may be on any file system that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playcast.forest.model import ForestSettings
from playcast.jobs import features, ingest, publishing, scoring, training
from playcast.jobs.model import Model
from playcast.operators.lookups import Lookups
from playcast.plans import (
    cleaning,
    exports,
    forecasts,
    matrices,
    models,
    plays,
    quality,
    results,
    streams,
)
from playcast.session import Query, get_or_create_session
from playcast.sources import schemas
from playcast.sources.exports import read_export_files
from playcast.sources.inputs import Inputs, read_parquet
from playcast.sources.tables import StoredTable, VersionLog
from playcast.streaming.base import StreamJob
from playcast.streaming.deliveries import CurrentPlays, LiveForecasts
from playcast.streaming.feed import FeedArchive, FeedHealth, SideMotion
from playcast.streaming.scores import DailyScores

_PATH_OPTIONS = {
    "csv": "CSV export file, or folder of them",
    "data": "folder with the input tables as <name>.parquet",
    "feed": "Parquet table of unlabelled feed rows",
    "forecasts": "Parquet table of outside models' forecasts",
    "landing": "folder in which Parquet files arrive",
    "lookups": "folder with team_aliases.parquet and turf_types.parquet",
    "model": "folder of model versions",
    "output": "folder to write to",
    "results": "Parquet table of play results",
    "table": "folder of a table that a job has published",
    "tracking": "Parquet table of labelled tracking rows",
}


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (
            exports,
            cleaning,
            plays,
            quality,
            matrices,
            models,
            forecasts,
            results,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_forest_settings(options: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        **{field.name: getattr(options, field.name) for field in fields(ForestSettings)}
    )


def _load_history(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, Lookups]:
    """Read tracking rows from a versioned table or plain Parquet, and return them with lookups fitted on them."""
    versioned_table = StoredTable(spark, options.tracking)
    inputs = Inputs(spark, options.lookups)
    tracking_df = (
        versioned_table.read()
        if versioned_table.exists()
        else read_parquet(spark, options.tracking, schemas.TRACKING)
    )
    return tracking_df, Lookups.learn(
        tracking_df, inputs.team_aliases, inputs.turf_types
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write it as Parquet."""
    result_df = get_named_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports into a tracking table and quarantine bad lines."""
    load_fn = (
        ingest.load_exports_by_header if options.by_header else ingest.load_exports
    )
    print(
        load_fn(read_export_files(spark, options.csv), options.output).count(),
        "rows loaded",
    )


def _load_results(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a batch of play results into the current results table."""
    results_df = read_parquet(spark, options.results, schemas.PLAY_RESULTS)
    ingest.upsert_results(ingest.get_results_table(spark, options.output), results_df)


def _grow_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the feed plays that have a result into a stored copy of the history."""
    inputs = Inputs(spark, options.data)
    ingest.upsert_history(
        inputs.tracking, inputs.feed, inputs.results, options.output
    ).groupBy("origin").count().show()


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the cleaned player rows and the lookups used to clean them."""
    print(
        features.write_players(*_load_history(spark, options), options.output).count(),
        "rows stored",
    )


def _plays(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the wide play table."""
    print(
        features.write_plays(*_load_history(spark, options), options.output).count(),
        "plays stored",
    )


def _matrix(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the scaled training matrix and its encoder state."""
    print(
        features.write_training_matrix(
            *_load_history(spark, options), options.output
        ).count(),
        "plays stored",
    )


def _blend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the five best external models and their blended forecasts."""
    forecasts_df = read_parquet(spark, options.forecasts, schemas.MODEL_FORECASTS)
    results_df = read_parquet(spark, options.results, schemas.PLAY_RESULTS)
    print(
        publishing.write_best_blend(forecasts_df, results_df, options.output).count(),
        "plays forecast",
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the mean of all external models' forecasts as CSV."""
    forecasts_df = read_parquet(spark, options.forecasts, schemas.MODEL_FORECASTS)
    play_count = publishing.publish_mean_forecasts(forecasts_df, options.output).count()
    print(play_count, "plays published in", VersionLog(spark, options.output).newest())


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a table no longer needs."""
    for folder in VersionLog(spark, options.table).superseded():
        print(folder)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate the forests and publish the best as the next model version."""
    model = training.train_ensemble(
        *_load_history(spark, options), options.model, _build_forest_settings(options)
    )
    model.fold_scores.orderBy("fold").show()


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the next model version on the history plus the feed plays that have a result."""
    training.retrain(
        Inputs(spark, options.data), options.model, _build_forest_settings(options)
    ).fold_scores.orderBy("fold").show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a feed table with the latest model version."""
    if options.publish:
        play_count = scoring.publish_feed(
            spark, options.model, options.feed, options.output
        ).count()
        print(
            play_count,
            "plays published in",
            VersionLog(spark, f"{options.output}/published").newest(),
        )
        return
    feed_df = read_parquet(spark, options.feed, schemas.TRACKING_FEED)
    print(
        scoring.score_feed(options.model, feed_df, options.output).count(),
        "deliveries forecast",
    )


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on CSV exports, score a feed and publish the forecasts as CSV."""
    paths = options.csv, options.feed, options.lookups, options.output
    print(
        scoring.train_and_forecast(
            spark, *paths, _build_forest_settings(options)
        ).count(),
        "plays forecast",
    )


def _stream_command(
    job_factory: Callable[[SparkSession, argparse.Namespace], StreamJob],
) -> Callable:
    def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
        job_factory(spark, options).start(
            options.landing, options.interval, options.files_per_batch
        ).awaitTermination()

    return run_stream


# Maps each streaming command to its help text, additional path options and job factory.
_STREAM_COMMANDS = {
    "stream-archive": (
        "Land the feed in a table exactly once.",
        (),
        lambda spark, opts: FeedArchive(spark, opts.output),
    ),
    "stream-health": (
        "Watch the feed hour by hour.",
        (),
        lambda spark, opts: FeedHealth(spark, opts.output),
    ),
    "stream-motion": (
        "Total each delivery's side speeds.",
        (),
        lambda spark, opts: SideMotion(spark, opts.output),
    ),
    "stream-plays": (
        "Keep the wide play table current.",
        ("model",),
        lambda spark, opts: CurrentPlays(
            spark, opts.output, Model.load(spark, opts.model).lookups
        ),
    ),
    "stream-forecasts": (
        "Forecast each delivery as it arrives.",
        ("model",),
        lambda spark, opts: LiveForecasts(spark, opts.output, opts.model),
    ),
    "stream-scores": (
        "Keep outside models' daily scores current as results arrive.",
        ("forecasts",),
        lambda spark, opts: DailyScores(
            spark,
            opts.output,
            read_parquet(spark, opts.forecasts, schemas.MODEL_FORECASTS),
        ),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str, summary: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary or handler.__doc__,
            description=summary or handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}", required=True, help=_PATH_OPTIONS[path_option]
            )
        return subparser

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    query_parser.add_argument("--output", help="new folder for the result")
    load_parser = add_command("load-csv", _load_csv, "csv", "output")
    load_parser.add_argument(
        "--by-header",
        action="store_true",
        help="take each file's columns from its own header",
    )
    add_command("load-results", _load_results, "results", "output")
    add_command("grow-history", _grow_history, "data", "output")
    add_command("clean", _clean, "tracking", "lookups", "output")
    add_command("plays", _plays, "tracking", "lookups", "output")
    add_command("matrix", _matrix, "tracking", "lookups", "output")
    add_command("blend", _blend, "forecasts", "results", "output")
    add_command("publish", _publish, "forecasts", "output")
    score_parser = add_command("score", _score, "model", "feed", "output")
    score_parser.add_argument(
        "--publish",
        action="store_true",
        help="also publish each play's newest forecast as CSV",
    )
    add_command("superseded", _superseded, "table")
    for train_parser in (
        add_command("train", _train, "tracking", "lookups", "model"),
        add_command("retrain", _retrain, "data", "model"),
        add_command("forecast", _forecast, "csv", "feed", "lookups", "output"),
    ):
        for field in fields(ForestSettings):
            option = f"--{field.name.replace('_', '-')}"
            train_parser.add_argument(
                option,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
    for name, (summary, path_options, job_factory) in _STREAM_COMMANDS.items():
        stream_parser = add_command(
            name,
            _stream_command(job_factory),
            "landing",
            "output",
            *path_options,
            summary=summary,
        )
        stream_parser.add_argument(
            "--interval",
            help="such as '30 seconds'; without it the stream catches up and stops",
        )
        stream_parser.add_argument(
            "--files-per-batch",
            type=int,
            help="most files at a time; not for whole deliveries",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:27}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playcast").setLevel(logging.INFO)
    try:
        options.run(get_or_create_session(), options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"playcast: {error}\n")
