"""Command-line interface: `python -m atalaya JOB --source FOLDER [--output FOLDER] [options]`.

Every job is a subcommand, and its options are derived from its keyword parameters.
"""

import argparse
import importlib
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from atalaya import jobs
from atalaya.session import create_session
from atalaya.sources.csv_exports import CsvExport
from atalaya.sources.schemas import TABLES
from atalaya.sources.sinks import write_table
from atalaya.sources.tables import Source, get_table_paths

Job = Callable[..., DataFrame]


def discover_jobs(*modules: types.ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are `spark` and `source`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in `atalaya.jobs`, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(jobs.__path__, "atalaya.jobs.")
    )
    return discover_jobs(*map(importlib.import_module, module_names))


def _get_option_parser(annotation) -> tuple[Callable[[str], object], str]:
    """Return the argparse type converter and metavar for a type annotation."""
    origin = typing.get_origin(annotation) or annotation
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_option_parser(type_args[0])
    if origin is Sequence:
        return (
            lambda text: [type_args[0](item.strip()) for item in text.split(",")],
            "A,B,...",
        )
    custom_parsers = {
        Mapping: (json.loads, "JSON"),
        Callable: (pkgutil.resolve_name, "MODULE:NAME"),
        date: (lambda text: date.fromisoformat(text) if text else None, "YYYY-MM-DD"),
    }
    return custom_parsers.get(origin, (origin, origin.__name__.upper()))


def _table_path(tables: Collection[str], text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of: {', '.join(tables)}"
        )
    return table, path


def build_parser(
    offered: Mapping[str, Job] | None = None, tables: Collection[str] = TABLES
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all jobs in `atalaya.jobs`."""
    parser = argparse.ArgumentParser(
        prog="atalaya", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_all_jobs()).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--source",
            metavar="FOLDER",
            help="folder with a <table>.parquet for each input",
        )
        command.add_argument(
            "--table",
            type=partial(_table_path, tables),
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="another path for one input; may be repeated",
        )
        command.add_argument(
            "--result",
            metavar="FOLDER",
            help="store the result as Parquet instead of showing it",
        )
        csv = command.add_argument_group("CSV inputs")
        csv.add_argument(
            "--csv-strict",
            action="store_true",
            help="fail on a bad record instead of setting it aside",
        )
        csv.add_argument(
            "--csv-multi-line", action="store_true", help="let quoted fields span lines"
        )
        csv.add_argument(
            "--csv-quarantine", metavar="FOLDER", help="where bad records are set aside"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                command.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=argparse.SUPPRESS,
                )
            else:
                converter, metavar = _get_option_parser(parameter.annotation)
                help_text = (
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                )
                command.add_argument(
                    flag,
                    type=converter,
                    metavar=metavar,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser


def _build_source(
    folder: str | None,
    overrides: list[tuple[str, str]],
    tables: Collection[str],
    **csv_options,
) -> Source:
    source = (
        {table: get_table_paths(folder, table) for table in tables} if folder else {}
    )
    for table, _ in overrides:
        paths = [path for name, path in overrides if name == table]
        source[table] = (
            CsvExport(paths, **csv_options) if any(csv_options.values()) else paths
        )
    return source


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Job] | None = None,
    tables: Collection[str] = TABLES,
) -> None:
    """Run the job named on the command line and show or write its result."""
    parser = build_parser(offered, tables)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    csv_options = {
        name: options.pop(f"csv_{name}")
        for name in ("strict", "multi_line", "quarantine")
    }
    source = _build_source(
        options.pop("source"), options.pop("table"), tables, **csv_options
    )
    if not source:
        parser.error("give --source or --table")
    result_df = job(create_session(), source, **options)
    if result_path:
        write_table(result_df, result_path)
    else:
        result_df.show(truncate=60)
