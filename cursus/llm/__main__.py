"""Command-line interface: `python -m cursus.llm <command> <corpus folder> --save <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cursus.llm import queries
from cursus.session import build_session

_OPTIONS = {
    "output": "new folder for the token files (default: one in the cluster's shared folder)",
    "tokenizer_dir": "folder of vocabulary files (default: the environment variable TOKENIZER_DIR)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one entry point of `queries` and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="cursus.llm", description="Prepare a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(function).parameters
        if function.__module__ == queries.__name__ and "data_dir" in parameters:
            description = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.set_defaults(function=function)
            subparser.add_argument("data_dir", help="folder of the corpus tables")
            subparser.add_argument(
                "--save", required=True, help="new Parquet folder for the result"
            )
            for option in sorted(_OPTIONS.keys() & parameters.keys()):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", help=_OPTIONS[option]
                )
    args = vars(parser.parse_args(argv))
    function = args.pop("function")
    save_path = args.pop("save")
    function(build_session(), **args).write.parquet(save_path)


if __name__ == "__main__":
    main()
