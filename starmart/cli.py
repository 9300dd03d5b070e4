"""Command-line interface. See ``python -m starmart --help``."""

import argparse
import sys
from collections.abc import Sequence
from configparser import ConfigParser
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import all_queries
from starmart.loads import full, periods
from starmart.quality.database import database_profile
from starmart.reports.sales import PERSPECTIVES, warehouse_sales_by
from starmart.schemas import ORDER_MODEL, STAR
from starmart.session import get_session
from starmart.sources.csv_folder import read_csv_folder
from starmart.sources.csv_scan import infer_types
from starmart.sources.exports import read_exports
from starmart.storage.database import Database
from starmart.storage.derby import connect
from starmart.storage.warehouse import MODES, LoadRefused, Warehouse

_MAX_DISPLAY_ROWS = 40
_MODELS = {"star": STAR, "orders": ORDER_MODEL}


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.database, _MODELS[getattr(args, "model", "star")]
    )


def _connect_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    config = ConfigParser(interpolation=None)
    config.optionxform = str
    with open(args.config, encoding="utf-8") as file:
        config.read_file(file)
    properties = dict(config["database"])
    return connect(spark, properties.pop("url"), properties, args.connections)


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into a warehouse, rejecting the load on a constraint violation."""
    return full.load_csv_folder(args.csv_folder, _get_warehouse(spark, args), args.mode)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of CSV files to typed exports, quarantining malformed records."""
    delivery = read_csv_folder(spark, args.csv_folder)
    delivery.save(args.data_dir)
    return delivery.account()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load typed exports into a warehouse, quarantining rows that violate a constraint."""
    exports = read_exports(spark, args.data_dir)
    if args.strict:
        return full.load_strictly(exports, _get_warehouse(spark, args), args.mode)
    return full.load_with_quarantine(
        exports, _get_warehouse(spark, args), args.mode, args.resume
    )


def _run_append_period(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    """Append one period's typed exports to a warehouse, unless that period is already stored."""
    exports = read_exports(spark, args.data_dir)
    return periods.append_period(exports, _get_warehouse(spark, args), args.period)


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the persons, products and orders that overwriting a warehouse would change."""
    return periods.diff_against_warehouse(
        read_exports(spark, args.data_dir), _get_warehouse(spark, args)
    )


def _run_load_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load typed exports into a relational database and return the rejected rows."""
    exports = read_exports(spark, args.data_dir)
    return full.load_database(exports, _connect_database(spark, args), args.resume)


def _run_etl_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into a relational database, or reject the entire load."""
    database = _connect_database(spark, args)
    full.load_csv_folder_into_database(
        args.csv_folder, database, args.quarantine, args.resume
    )
    return database_profile(database)


def _run_infer_types(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the column types of every CSV file in a folder."""
    return infer_types(spark, args.csv_folder).orderBy("path", "column_no")


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report sales from an existing warehouse by one or more dimensions."""
    warehouse = _get_warehouse(spark, args)
    if not warehouse.loads():
        raise SystemExit(f"nothing has been loaded into {args.warehouse}")
    return warehouse_sales_by(warehouse.tables(), args.by)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a data folder."""
    query = all_queries()[args.name]
    if not args.target:
        return query(spark, args.data_dir)
    if "target" not in signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --target")
    return query(spark, args.data_dir, target=args.target)


_ARGUMENTS = {
    "csv_folder": {"help": "folder of delivered CSV files"},
    "data_dir": {"help": "folder of typed exports, shop_<source>.parquet"},
    "warehouse": {"help": "folder of the warehouse"},
    "config": {
        "help": "INI file whose [database] section holds url, user and password"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "period": {"help": "name of the period, such as 2024-05"},
    "quarantine": {
        "help": "folder of the table of files and records that cannot be read"
    },
    "--model": {"choices": _MODELS, "default": "star", "help": "which tables to build"},
    "--strict": {
        "action": "store_true",
        "help": "refuse the load instead of setting rows aside",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "open connections per table, at most",
    },
    "--database": {
        "default": "shop",
        "help": "name of the warehouse in the Spark catalog",
    },
    "--mode": {"choices": MODES, "default": "append"},
    "--resume": {"action": "store_true", "help": "finish a load that stopped"},
    "--by": {"nargs": "+", "choices": PERSPECTIVES, "required": True},
    "--target": {
        "help": "folder for the job's stored tables; a stream resumes from it"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}

_COMMANDS = {
    "etl": (_run_etl, ["csv_folder", "warehouse", "--database", "--model", "--mode"]),
    "etl-to-database": (
        _run_etl_to_database,
        ["csv_folder", "config", "quarantine", "--connections", "--resume"],
    ),
    "ingest": (_run_ingest, ["csv_folder", "data_dir"]),
    "infer-types": (_run_infer_types, ["csv_folder"]),
    "load": (
        _run_load,
        [
            "data_dir",
            "warehouse",
            "--database",
            "--model",
            "--mode",
            "--strict",
            "--resume",
        ],
    ),
    "append-period": (
        _run_append_period,
        ["data_dir", "warehouse", "period", "--database"],
    ),
    "diff": (_run_diff, ["data_dir", "warehouse", "--database"]),
    "to-database": (
        _run_load_to_database,
        ["data_dir", "config", "--connections", "--resume"],
    ),
    "report": (_run_report, ["warehouse", "--database", "--by"]),
    "query": (_run_query, ["name", "data_dir", "--target"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 for a rejected load."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0

    try:
        result = args.run(get_session(), args)
    except LoadRefused as error:
        print(f"refused: {error}", file=sys.stderr)
        if isinstance(error, full.RulesBroken):
            error.violations.groupBy("table_name", "reason").count().show(
                _MAX_DISPLAY_ROWS, False
            )
        return 1

    if result is None:
        print("nothing to do")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
