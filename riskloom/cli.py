"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any

from riskloom.jobs import JOBS, Job
from riskloom.runtime.session import build_session
from riskloom.sources.inputs import Source
from riskloom.sources.tables import write_and_read_table
from riskloom.streaming.running import StreamOptions

# Help text for options shared across jobs. Job-specific options are documented in each job's docstring.
_SHARED_OPTION_HELP = {
    "output": "folder to write to",
    "report": "folder for the report",
    "processed": "folder of the processed layer",
    "analytics": "folder of the analytics layer",
    "typed_copy": "folder for a Parquet copy of the analytics layer",
    "one_month_form": "read all issue months in the one form that most have",
    "macro": "folder of the macro series, if not the source",
    "extracts": "folder for the dashboard extracts",
    "store": "folder of the stored tables; give the same one on every run",
    "warehouse": "folder of the warehouse",
    "database": "name of the warehouse in the Spark catalog",
    "file_format": "parquet, csv or csv.gz",
    "url": "JDBC address",
    "properties": "file of key=value connection properties",
    "first": "first day of the period",
    "last": "last day of the period",
    "initial_load_end": "loans delivered before this day form the initial load",
    "training_end": "loans issued before this day are trained on",
    "reuse_model": "score with the model saved last in the output folder instead of fitting one",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job = JOBS[args.job]
    result = job(
        build_session(args.master), _source(args.source), **_get_job_options(job, args)
    )
    if args.save:
        result = write_and_read_table(result, args.save, f"{args.job}_result")
    result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Loan risk and complaint analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            nargs="+",
            help="folder that holds the raw inputs, or NAME=PATH for each",
        )
        for parameter in _get_optional_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also store the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _source(source_args: Sequence[str]) -> Source:
    pairs = [arg.partition("=") for arg in source_args]
    if all(name.isidentifier() and path for name, _, path in pairs):
        return {name: path for name, _, path in pairs}
    if len(source_args) > 1:
        raise SystemExit("Give either one folder or NAME=PATH for each input")
    return source_args[0]


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_parts = (
        _SHARED_OPTION_HELP.get(parameter.name),
        None if default is None else "default: %(default)s",
    )
    add_argument = partial(
        subparser.add_argument,
        flag,
        default=default,
        help="; ".join(filter(None, help_parts)),
    )
    match default:
        case StreamOptions():
            subparser.add_argument(
                "--interval",
                help='keep running and look for input this often: "5 minutes"',
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            subparser.add_argument(
                "--state-partitions", type=int, help="fixed by the first run"
            )
        case False:
            subparser.add_argument(
                flag, action="store_true", help=_SHARED_OPTION_HELP.get(parameter.name)
            )
        case None:
            add_argument(
                type=_read_properties if parameter.name == "properties" else str
            )
        case tuple():
            add_argument(nargs="+")
        case date():
            add_argument(type=date.fromisoformat)
        case _:
            add_argument(type=type(default))


def _get_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    def get_option_value(parameter: inspect.Parameter) -> Any:
        if isinstance(parameter.default, StreamOptions):
            return StreamOptions(
                args.interval, args.files_per_batch, args.state_partitions
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: get_option_value(parameter)
        for parameter in _get_optional_parameters(job)
    }


def _read_properties(path: str) -> dict[str, str]:
    """Read connection properties from a file, which keeps passwords out of the process list."""
    pairs = (
        line.partition("=")
        for line in Path(path).read_text().splitlines()
        if not line.startswith("#")
    )
    return {key.strip(): value.strip() for key, separator, value in pairs if separator}
