"""Run a corpus operator with production settings on a data folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from playcast.llm import queries
from playcast.session import get_or_create_session

COMMANDS = (
    queries.quality_scores,
    queries.license_scan,
    queries.exact_copies,
    queries.repeated_lines,
    queries.similarity_classes,
    queries.repeated_passages,
    queries.source_mix,
    queries.packed_pieces,
    queries.document_shards,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet, and labels.parquet if used",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder to write to, which must not exist yet",
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.query(get_or_create_session(), args.data).write.parquet(args.output)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
