"""Run the library's jobs and queries from a shell or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from panelcast import catalog
from panelcast.session import get_session
from panelcast.sources.readers import INPUT_FORMATS, InputError
from panelcast.sources.writers import write_parquet
from panelcast.streaming.runner import SourceOptions


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _print_catalog()
        return
    spark = get_session(arguments.master, dict(arguments.conf))
    try:
        (_run_job if arguments.command == "run" else _run_query)(spark, arguments)
    except InputError as error:
        parser.exit(1, f"{error}\n")


def _print_catalog() -> None:
    for title, functions in (
        ("Jobs", catalog.get_jobs()),
        ("Queries", catalog.get_queries()),
    ):
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:<34}{_get_doc_summary(function)}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    function = catalog.get_jobs()[arguments.job]
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "intake" in parameters:
        source_options = SourceOptions(
            **{
                field.name: getattr(arguments, field.name)
                for field in fields(SourceOptions)
            }
        )
        function(spark, **kwargs, intake=source_options).wait()
    else:
        function(spark, **kwargs)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = catalog.get_queries()[arguments.query](spark, arguments.data)
    if arguments.output:
        write_parquet(result, f"{arguments.output}/{arguments.query}")
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a setting",
    )

    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs and queries")

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, function in catalog.get_jobs().items():
        job_parser = job_subparsers.add_parser(
            name,
            parents=[session_parser],
            help=_get_doc_summary(function),
            description=inspect.getdoc(function),
        )
        _add_job_options(job_parser, function)

    query_parser = subparsers.add_parser(
        "query", parents=[session_parser], help="show or store the result of a query"
    )
    query_parser.add_argument("query", choices=catalog.get_queries(), metavar="QUERY")
    query_parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as <table>.parquet",
    )
    query_parser.add_argument(
        "--output",
        help="store the result as Parquet in OUTPUT/QUERY, instead of showing it",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add CLI options for a job's path, input format, integer, year range and streaming source parameters."""
    for name, parameter in inspect.signature(function).parameters.items():
        option = "--" + name.removesuffix("_path").replace("_", "-")
        if name.endswith("_path"):
            parser.add_argument(option, dest=name, required=True, metavar="PATH")
        elif name == "input_format":
            parser.add_argument(
                option,
                choices=INPUT_FORMATS,
                help="by default told from the file names",
            )
        elif parameter.annotation is int:
            parser.add_argument(
                option, type=int, default=parameter.default, help="default: %(default)s"
            )
        elif parameter.annotation is range:
            help_text = f"default: {parameter.default[0]}-{parameter.default[-1]}"
            parser.add_argument(
                option,
                type=_parse_year_range,
                default=parameter.default,
                metavar="FIRST-LAST",
                help=help_text,
            )
        elif name == "intake":
            parser.add_argument(
                "--stream-format",
                dest="file_format",
                choices=("parquet", "csv"),
                default="parquet",
            )
            parser.add_argument(
                "--interval",
                help='keep running, with a batch every "5 minutes", for example',
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="cut a backlog into batches of this many files",
            )
            parser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed by the first run; default: one per core",
            )


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    if not (first.isdigit() and last.isdigit() and int(first) <= int(last)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a span of years such as 2018-2020"
        )
    return range(int(first), int(last) + 1)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
