"""Command-line interface: ``tomekin <job> --tables <folder> --output <folder> [options]``.

Each job is a subcommand, with help text taken from its docstring and options from its keyword-only parameters.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tomekin import __version__
from tomekin.errors import MissingInputError, SearchError, StageError
from tomekin.operators.matrix import Chunking
from tomekin.operators.patterns import GraphQuery
from tomekin.plans import (
    acquisition,
    catalog,
    corpus,
    evaluation,
    experiments,
    graph,
    multilabel,
    new_books,
    prediction,
    sizes,
    stems,
    stored,
    tfidf,
    vectors,
    words,
)
from tomekin.plans.run import INPUT_TABLES, Inputs, Run
from tomekin.session import build_session
from tomekin.sources.rdf import Namespaces
from tomekin.streaming import jobs as streams
from tomekin.streaming.feeds import Pace

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    graph,
    catalog,
    acquisition,
    corpus,
    sizes,
    words,
    stems,
    vectors,
    tfidf,
    prediction,
    stored,
    evaluation,
    multilabel,
    experiments,
    new_books,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 2 for a missing input or invalid option, 1 for a failed step."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tomekin").setLevel(logging.INFO)
    try:
        result_df = _run(
            build_session(dict(args.conf)), discover_jobs()[args.job], args
        )
    except (MissingInputError, ValueError) as error:
        print(f"tomekin: {error}", file=sys.stderr)
        return 2
    except (SearchError, StageError) as error:
        print(f"tomekin: {error}\n{error.__cause__ or ''}".rstrip(), file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tomekin", description="Text analysis for digital libraries, on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_shared_options(subparser)
        job_options = subparser.add_argument_group("options of this job")
        for param in _keyword_parameters(job):
            job_options.add_argument(
                _to_flag(param.name),
                dest=f"job_{param.name}",
                **_build_option_kwargs(param),
            )
    return parser


def _run(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    inputs = Inputs(
        **{field.name: getattr(args, field.name) for field in fields(Inputs)}
    )
    job_kwargs = {
        param.name: getattr(args, f"job_{param.name}")
        for param in _keyword_parameters(job)
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, inputs, args.output, **job_kwargs)
    return Run(spark, inputs, args.output).save_table(
        job.__name__, job(spark, inputs, **job_kwargs)
    )


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the job writes"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--tables",
        metavar="FOLDER",
        help="Parquet tables, for every input that is not given",
    )
    for name, table in INPUT_TABLES.items():
        inputs.add_argument(
            _to_flag(name), metavar="LOCATION", help=f"in place of the table {table}"
        )
    inputs.add_argument(
        "--raw-labels",
        action="store_true",
        help="split label lines at their first comma only",
    )
    inputs.add_argument(
        "--listing-of-paths",
        action="store_true",
        help="the listing holds paths between white space",
    )
    inputs.add_argument(
        "--namespaces",
        type=_make_fields_parser(Namespaces, str),
        default=Namespaces(),
        metavar="PREFIX=URI,...",
        help="what prefixes stand for, in place of what the catalog files declare",
    )


def _keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _build_option_kwargs(param: inspect.Parameter) -> dict:
    param_type = param.annotation
    kwargs = {"default": param.default, "help": "default: %(default).80s"}
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = get_args(param_type), "+"
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    converter, metavar = {
        datetime: (_instant, "ISO_TIME"),
        GraphQuery: (_query_file, "JSON_FILE"),
        Chunking: (_make_fields_parser(Chunking, int), "limit=N|count=N"),
        Pace: (_make_fields_parser(Pace, int), "files_per_batch=N,every_seconds=N"),
    }.get(param_type, (param_type, param.name.upper()))
    return kwargs | {"type": converter, "metavar": metavar}


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE.")
    return key, value


def _make_fields_parser(
    target_type: type, converter: Callable[[str], object]
) -> Callable[[str], object]:
    def parse(text: str) -> object:
        try:
            return target_type(
                **{
                    name: converter(value)
                    for name, value in map(_pair, text.split(","))
                }
            )
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _query_file(path: str) -> GraphQuery:
    try:
        return GraphQuery.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
