"""Command-line interface: `python -m cursus <command> <data folder> [options]`.

Each command maps to an entry point in `cursus.queries`, and its options map to that function's keyword-only arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from cursus.clock import Clock
from cursus.queries import learning, loads, privacy, quality, reports, streams
from cursus.reports.catalogue import UnknownReport
from cursus.session import build_session
from cursus.sources.database import JDBC_SCHEME
from cursus.sources.warehouse import REFUSED, Warehouse
from cursus.streaming.runner import NotAStream

EXIT_USAGE_ERROR = 2
EXIT_REFUSED = 3


def _rating_range(text: str) -> tuple[int, int]:
    low, high = text.split("-")
    return int(low), int(high)


# argparse settings for each entry point keyword argument.
_OPTIONS = {
    "output": dict(
        required=True,
        help="warehouse folder to write to; may be the data folder itself",
    ),
    "clock": dict(
        type=Clock.parse,
        metavar="TIME",
        help="ISO date or time to use as now (default: the real time)",
    ),
    "cutoff": dict(
        type=date.fromisoformat,
        required=True,
        help="learn from what happened before this day",
    ),
    "fewest_uses": dict(
        type=int,
        help="rarer words are not kept, as they could point at their author (default: 5)",
    ),
    "files_per_batch": dict(type=int, help="most Parquet files in one batch"),
    "interval": dict(help="keep running, with a batch this often, such as '1 minute'"),
    "name": dict(required=True, help="name of the report"),
    "names": dict(nargs="+", help="names of reports"),
    "note_max": dict(type=int, help="highest rating (default: 5)"),
    "note_min": dict(type=int, help="lowest rating (default: 1)"),
    "pause_at": dict(
        type=datetime.fromisoformat,
        help="time of arrival at which the first invocation stops",
    ),
    "ranges": dict(
        type=_rating_range, nargs="+", metavar="LOW-HIGH", help="rating ranges"
    ),
    "refresh_id": dict(
        help="names this refresh (default: the day and a digest of the landed files)"
    ),
    "requests_dir": dict(
        help="folder that holds privacy_requests.parquet (default: the data folder)"
    ),
    "seed": dict(type=int, help="draws another sample"),
    "signed_from": dict(type=date.fromisoformat, help="first day of signature"),
    "signed_to": dict(type=date.fromisoformat, help="last day of signature"),
}


def get_commands() -> dict[str, Callable]:
    """Return all entry points, keyed by name."""
    return {
        name: func
        for module in (loads, quality, privacy, reports, streams, learning)
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cursus", description="Training-course data on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, func in get_commands().items():
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="folder of stored tables and landed files; for reports, also a JDBC URL",
        )
        for keyword in _get_keyword_only_args(func):
            subparser.add_argument(
                f"--{keyword.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[keyword],
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="rows to print (default: 50)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code tells a scheduler whether the command's last step was refused."""
    args = {"clock": Clock.wall(), **vars(build_parser().parse_args(argv))}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cursus").setLevel(logging.INFO)
    func = get_commands()[args["command"]]
    spark = build_session()
    try:
        result = func(
            spark,
            args["data_dir"],
            **{key: args[key] for key in _get_keyword_only_args(func) if key in args},
        )
    except (UnknownReport, NotAStream, FileNotFoundError, AnalysisException) as exc:
        if (
            isinstance(exc, AnalysisException)
            and exc.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        logging.error("%s", exc)
        return EXIT_USAGE_ERROR
    if args["save"]:
        result.write.parquet(args["save"])
    elif args["show"]:
        result.show(args["show"], truncate=False)
    output = args.get("output")
    refused = (
        output
        and not output.startswith(JDBC_SCHEME)
        and Warehouse(spark, output).last_step.outcome == REFUSED
    )
    return EXIT_REFUSED if refused else 0


def _get_keyword_only_args(func: Callable) -> list[str]:
    return inspect.getfullargspec(func).kwonlyargs
