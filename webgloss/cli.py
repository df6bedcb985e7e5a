"""Command-line interface: ``python -m webgloss {query,merge,ingest,build,run,jobs} ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import webgloss
from webgloss.builders.everything import BUILDERS, build_all_annotations
from webgloss.operators.merge import MERGE_KINDS, MergeInput, merge
from webgloss.plans.runner import run_query
from webgloss.session import build_session
from webgloss.sources import catalog, downloads, sinks
from webgloss.sources.formats import to_spark_path
from webgloss.sources.shards import read_with_merged_schema
from webgloss.workspace import JOBS, Job, Workspace

log = logging.getLogger(__name__)

_COMMON_PARAMETERS = ("spark", "data_dir", "output")
_JOB_PACKAGES = (
    "builders",
    "models",
    "plans",
    "publishing",
    "reports",
    "sources",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. Jobs register themselves when their module is imported."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"webgloss.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def _get_job_options(job_fn: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job_fn).parameters
    return {
        name: param
        for name, param in parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def _parse_job_options(
    job_fn: Job, settings: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Convert ``name=value`` settings to the job's declared types. Repeat a name to pass a list."""
    parameters, options = _get_job_options(job_fn), {}
    for name, text in settings:
        if name not in parameters:
            raise ValueError(
                f"{job_fn.__name__} has no option {name}; it has {list(parameters)}"
            )
        type_name = parameters[name].annotation.removesuffix(" | None")
        if type_name.startswith("Sequence"):
            options.setdefault(name, []).extend([text] if text else [])
        elif type_name == "bool":
            if text.lower() not in ("true", "false"):
                raise ValueError(f"{name} must be true or false, not {text!r}")
            options[name] = text.lower() == "true"
        else:
            options[name] = {"int": int, "float": float, "str": str}[type_name](text)
    return options


def _list_jobs() -> None:
    for name, job_fn in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}")
        for option in _get_job_options(job_fn).values():
            print(f"    --set {option.name}=...  (default: {option.default!r})")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job_fn = discover_jobs().get(args.job)
    if job_fn is None:
        raise ValueError(f"there is no job {args.job}; the command 'jobs' lists them")
    options = _parse_job_options(job_fn, args.set)
    if "output" in inspect.signature(job_fn).parameters:
        result = job_fn(spark, args.data, args.output, **options)
    else:
        df = job_fn(spark, args.data, **options)
        result = Workspace(spark, args.data, args.output).publish(args.job, df)
    if args.show:
        result.show(args.show, truncate=60)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    specs = (args.index, args.join, args.action)
    run_query(spark, *specs, args.arguments, output=args.output, base=args.base)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    profile = build_all_annotations(spark, args.data, args.output, args.annotations)
    profile.orderBy("annotation").show(len(BUILDERS), truncate=False)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = [
        _load_merge_input(spark, location, *settings)
        for location, *settings in args.input
    ]
    if args.inspect:
        empty_inputs = [replace(item, table=item.table.limit(0)) for item in inputs]
        merge(empty_inputs, _names(args.keys), args.how).printSchema()
        return
    merged = merge(inputs, _names(args.keys), args.how)
    partition_cols = _names(args.partition_by)
    written_df, metrics = sinks.write_parquet(
        merged, args.output, partition_by=partition_cols
    )
    print(
        f"wrote {args.output}: {metrics['rows']} rows, {len(written_df.columns)} columns"
    )


def _load_merge_input(spark: SparkSession, location: str, *settings: str) -> MergeInput:
    options = dict(setting.partition("=")[::2] for setting in settings)
    unknown = options.keys() - {"prefix", "keys", "exclude"}
    if unknown:
        raise ValueError(
            f"an input takes prefix=, keys= and exclude=, not {', '.join(unknown)}"
        )
    df = read_with_merged_schema(spark, to_spark_path(location))
    join_keys = _names(options.get("keys"))
    exclude_cols = _names(options.get("exclude"))
    return MergeInput(df, options.get("prefix", ""), join_keys, exclude_cols)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = {
        name: downloads.read_records(spark, name, location)
        for name, location in args.table
    }
    if args.directory:
        tables["directory_lines"] = downloads.read_directory_lines(
            spark, args.directory
        )
    if args.list:
        tables["list_lines"] = downloads.read_list_lines(spark, dict(args.list))
    if args.documents:
        tables["source_documents"] = downloads.read_source_documents(
            spark, dict(args.documents)
        )
    if not tables:
        raise ValueError(
            "name something to ingest: --directory, --list, --documents or --table"
        )
    for name, df in tables.items():
        path = catalog.table_path(args.data, name)
        print(f"wrote {path}: {sinks.write_parquet(df, path).figures['rows']} rows")


def _names(text: str | None) -> list[str]:
    return text.split(",") if text else []


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--index", required=True, help="YAML spec of the index")
    parser.add_argument(
        "--join", action="append", default=[], help="YAML spec of a join, in order"
    )
    parser.add_argument("--action", required=True, help="YAML spec of the query")
    parser.add_argument(
        "--base", help="where relative paths start (default: each spec's folder)"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one CSV per argument"
    )
    parser.add_argument("arguments", nargs="*", help="the action runs once for each")


def _merge_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        nargs="+",
        action="append",
        required=True,
        metavar="ITEM",
        help="a file, folder or pattern, then any of prefix=P keys=A,B exclude=C,D",
    )
    parser.add_argument(
        "--keys", help="comma-separated keys of the inputs that name none"
    )
    parser.add_argument("--how", choices=MERGE_KINDS, default="inner")
    parser.add_argument(
        "--partition-by", help="comma-separated columns that become folders"
    )
    output_group = parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output", help="the Parquet folder to create")
    output_group.add_argument(
        "--inspect", action="store_true", help="only show the resulting columns"
    )


def _ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder in which to create the tables"
    )
    parser.add_argument("--directory", help="location of the web directory's TSV files")
    _add_key_value_option(parser, "--list", "NAME=LOCATION", "the files of one list")
    _add_key_value_option(
        parser, "--documents", "KIND=FOLDER", "the documents of one kind"
    )
    _add_key_value_option(
        parser, "--table", "NAME=LOCATION", "JSON or CSV files with a table's columns"
    )


def _build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for one subfolder per annotation"
    )
    parser.add_argument(
        "annotations", nargs="*", help=f"default: {', '.join(BUILDERS)}"
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the job's results")
    _add_key_value_option(
        parser,
        "--set",
        "OPTION=VALUE",
        "an option of the job; repeat it to give a list",
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print some rows"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="webgloss", description=webgloss.__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, add_options, help_text in (
        (
            "query",
            _query,
            _query_options,
            "run index, join and action specs, and write CSV",
        ),
        ("merge", _merge, _merge_options, "merge Parquet annotations into one"),
        ("ingest", _ingest, _ingest_options, "turn downloaded files into input tables"),
        ("build", _build, _build_options, "build annotations; run it again to resume"),
        ("run", _run, _run_options, "run one job"),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(handler=handler)
        add_options(subparser)
    subparsers.add_parser("jobs", help="list the jobs and their options")
    return parser


def _summarize_error(error: Exception) -> str:
    if (
        isinstance(error, AnalysisException)
        and error.getCondition() == "PATH_ALREADY_EXISTS"
    ):
        path = error.getMessageParameters()["outputPath"]
        return (
            f"{path} exists already, and nothing is overwritten; choose another folder"
        )
    return str(error).strip().splitlines()[0]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a user error, print a one-line message and return exit code 2."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("webgloss").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master, dict(args.conf)), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"webgloss: {_summarize_error(error)}", file=sys.stderr)
        return 2
    return 0
