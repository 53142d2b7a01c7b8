"""Run a job or query by name. Jobs write to --target; queries only print unless --target is set."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart.catalog import queries
from aeromart.session import build_session
from aeromart.sources import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    SchemaError,
    Store,
    Tables,
    read_dump,
    scratch_scope,
)
from aeromart.sources.stores import WRITE_MODES
from aeromart.streaming.runner import TriggerConfig

_STORE_HELP = {
    "source": "a folder, catalog:DATABASE, connector:TABLE_PREFIX or dump:FILE",
    "target": "a folder or, if the job allows, catalog:DATABASE or connector:TABLE_PREFIX",
}
_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse options for each job or query parameter, keyed by parameter name.
_PARAMETERS = {
    "mode": {"choices": WRITE_MODES, "help": "what to do if the table exists"},
    "first": {**_DATE_ARGUMENT, "help": "first day to load"},
    "last": {**_DATE_ARGUMENT, "help": "last day to load"},
    "reload": {"action": "store_true", "help": "load finished months again"},
    "stop_after": {
        "type": int,
        "metavar": "MONTHS",
        "help": "stop after this many months",
    },
    "months_per_pass": {
        "type": int,
        "help": "months to compute in one pass over the segments",
    },
    "table": {"help": "the table's name in the catalog"},
    "location": {"metavar": "FOLDER", "help": "where the table's new files go"},
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "erase tickets last active before this",
    },
    "holding_flights": {
        "type": int,
        "nargs": "+",
        "help": "flights that hold open-dated segments",
    },
    "count": {"type": int, "help": "number of places to list"},
    "learn_before": {
        **_DATE_ARGUMENT,
        "help": "learn from flights before this day and score the rest",
    },
    "first_day": {**_DATE_ARGUMENT, "help": "first day to forecast"},
    "days": {"type": int, "help": "number of days to forecast"},
    "clusters": {"type": int, "help": "number of clusters"},
    "risk": {"type": float, "help": "accepted chance that a cabin has too few seats"},
    "threshold": {
        "type": float,
        "help": "how many spreads from normal count as unusual",
    },
    "least_history": {
        "type": int,
        "metavar": "DAYS",
        "help": "days needed to judge an airport",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0, or 2 if an input is missing or mistyped."""
    args = _build_parser().parse_args(argv)
    active_session = SparkSession.getActiveSession()
    session = (
        nullcontext(active_session)
        if active_session
        else build_session(args.command, args.master)
    )
    with session as spark, scratch_scope(spark):
        try:
            result_df = _run_command(spark, args)
        except SchemaError as error:
            print(f"aeromart: {error}", file=sys.stderr)
            return 2
        if args.show:
            result_df.show(args.show, truncate=40)
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    command_fn = queries()[args.command]
    parameters = inspect.signature(command_fn).parameters
    source = _open_source(spark, args)
    target = _store(args, "target")
    kwargs = {name: getattr(args, name) for name in parameters if name in _PARAMETERS}
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    if "target" in parameters:
        return command_fn(spark, source, target, **kwargs)
    result_df = command_fn(spark, source, **kwargs)
    return result_df if target is None else target.replace(result_df, args.command)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    scheme, _, path = args.source.partition(":")
    if scheme == "dump":
        return read_dump(spark, path, dict(args.source_table))
    return Tables(spark, _store(args, "source"), args.lenient_types)


def _store(args: argparse.Namespace, role: str) -> Store | None:
    location = getattr(args, role)
    data_format = getattr(args, f"{role}_format")
    if location is None:
        return None
    store_kwargs = {
        "names": dict(getattr(args, f"{role}_table")),
        "options": dict(getattr(args, f"{role}_option")),
    }
    scheme, _, namespace = location.partition(":")
    if scheme == "catalog":
        return CatalogStore(namespace, **store_kwargs)
    if scheme == "connector":
        table_option = "dbtable" if data_format == "jdbc" else "table"
        return ConnectorStore(data_format, namespace, table_option, **store_kwargs)
    return FolderStore(location, data_format, **store_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aeromart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command_fn in queries().items():
        docstring = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, command_fn)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command_fn: Callable) -> None:
    parameters = inspect.signature(command_fn).parameters
    _add_store_arguments(parser, "source", required=True)
    _add_store_arguments(parser, "target", required="target" in parameters)
    for name, parameter in parameters.items():
        if name in _PARAMETERS:
            flag = "--" + name.replace("_", "-")
            kwargs = {
                "required": parameter.default is parameter.empty,
                "default": parameter.default,
            }
            parser.add_argument(flag, **kwargs, **_PARAMETERS[name])
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="most new files in one batch"
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
    parser.add_argument(
        "--lenient-types",
        action="store_true",
        help="accept any numeric type whose values fit",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument("--master", help="the Spark master, if not run by spark-submit")


def _add_store_arguments(
    parser: argparse.ArgumentParser, role: str, required: bool
) -> None:
    group = parser.add_argument_group(role)
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    group.add_argument(f"--{role}", required=required, help=_STORE_HELP[role])
    group.add_argument(
        f"--{role}-format",
        default="parquet",
        metavar="FORMAT",
        help="file format or connector",
    )
    group.add_argument(
        f"--{role}-table",
        metavar="TABLE=NAME",
        help="another name or path for a table",
        **key_value_kwargs,
    )
    group.add_argument(
        f"--{role}-option",
        metavar="KEY=VALUE",
        help="an option of the format",
        **key_value_kwargs,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value
