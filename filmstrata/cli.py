"""Command-line interface to refresh, query, report on or copy a warehouse, or run a named query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import incremental, refresh, reports, storage
from filmstrata.plans.landing import LandingArea
from filmstrata.plans.layout import YEARS, delivery_layout
from filmstrata.session import build_session
from filmstrata.sources.archives import read_archives
from filmstrata.sources.warehouse import (
    FORMAT_SETTING,
    FORMATS,
    PREFIX_SETTING,
    ROOT_SETTING,
    Warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "quality", "analytics", "matching", "learning", "streaming")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Return the queries from all query packages, keyed by name."""
    modules = [
        import_module(f"filmstrata.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:31} {inspect.getdoc(query)}")


def _query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    spark.conf.set(FORMAT_SETTING, arguments.format)
    if arguments.warehouse:
        spark.conf.set(ROOT_SETTING, arguments.warehouse)
        spark.conf.set(PREFIX_SETTING, arguments.prefix)
    _write_or_show(
        discover_queries()[arguments.name](spark, arguments.data_dir), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    warehouse = _warehouse(arguments)
    for table in warehouse.tables():
        warehouse.publish(table)
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _report(arguments: argparse.Namespace) -> None:
    warehouse = _warehouse(arguments)
    if arguments.name:
        _write_or_show(reports.build_report(warehouse, arguments.name), arguments)
    else:
        summary = reports.run_reports(warehouse, arguments.output)
        summary.orderBy("place", "report").show(arguments.rows, truncate=60)


def _copy(arguments: argparse.Namespace) -> None:
    target = _warehouse(arguments)
    source = Warehouse(target.spark, arguments.source)
    storage.copy_tables(source, target, source.tables())
    comparison = storage.compare_tables(source, target, source.tables())
    comparison.show(2 * len(source.tables()), truncate=False)


def _refresh(arguments: argparse.Namespace) -> None:
    warehouse = _warehouse(arguments)
    years = range(arguments.first_year, arguments.last_year + 1)
    layout = delivery_layout(
        arguments.catalog_folder,
        arguments.ratings_folder,
        arguments.listing_name,
        years,
    )
    if arguments.archives:
        archives = read_archives(warehouse.spark, arguments.archives)
        refresh.refresh_from_archives(warehouse, archives, layout, arguments.strict)
    elif arguments.delivery:
        folder = arguments.delivery
        refresh.refresh_from_folder(
            warehouse, folder, layout, arguments.strict, arguments.lenient
        )
    elif arguments.add:
        landing = LandingArea.of(warehouse)
        landing.land_pending(read_archives(warehouse.spark, arguments.add))
        incremental.refresh_incrementally(
            warehouse, landing.files(), layout, arguments.strict
        )
        refresh.store_reports(warehouse)
    else:
        refresh.refresh_models(warehouse, layout, arguments.strict, resume=True)
        refresh.store_reports(warehouse)
    refresh.table_counts(warehouse, layout).show(truncate=False)


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), arguments.warehouse, arguments.prefix, arguments.format
    )


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    table_opts = argparse.ArgumentParser(add_help=False)
    table_opts.add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )
    table_opts.add_argument(
        "--format", choices=FORMATS, default=FORMATS[0], help="of tables written"
    )
    warehouse_opts = argparse.ArgumentParser(add_help=False, parents=[table_opts])
    warehouse_opts.add_argument("warehouse", help="shared folder that holds the tables")

    parser = argparse.ArgumentParser(prog="filmstrata", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the named queries").set_defaults(
        run=_list
    )

    query_cmd = commands.add_parser(
        "query", parents=[table_opts, output_opts], help="run a named query"
    )
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query_cmd.add_argument("data_dir", help="folder of the input tables")
    query_cmd.add_argument(
        "--warehouse", help="store tables here instead of in a scratch folder"
    )
    query_cmd.set_defaults(run=_query)

    sql_cmd = commands.add_parser(
        "sql", parents=[warehouse_opts, output_opts], help="run SQL on a warehouse"
    )
    sql_cmd.add_argument(
        "statement", help="for example 'SELECT count(*) FROM gold.movies'"
    )
    sql_cmd.set_defaults(run=_sql)

    report_cmd = commands.add_parser(
        "report", parents=[warehouse_opts, output_opts], help="report on stored facts"
    )
    report_cmd.add_argument(
        "name", nargs="?", choices=reports.REPORTS, help="one report, not all"
    )
    report_cmd.set_defaults(run=_report)

    copy_cmd = commands.add_parser(
        "copy", parents=[warehouse_opts], help="copy all tables and compare them"
    )
    copy_cmd.add_argument("--source", required=True, help="the warehouse to copy from")
    copy_cmd.set_defaults(run=_copy)

    refresh_cmd = commands.add_parser(
        "refresh", parents=[warehouse_opts], help="rebuild tables and reports"
    )
    source = refresh_cmd.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--archives", help="a ZIP file or a folder of them, one per delivery"
    )
    source.add_argument(
        "--add", help="like --archives, but update only what new files touch"
    )
    source.add_argument("--delivery", help="folder of a single unpacked delivery")
    source.add_argument(
        "--resume", action="store_true", help="finish from the stored bronze layer"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="stop at malformed numbers"
    )
    refresh_cmd.add_argument(
        "--lenient", action="store_true", help="load a --delivery that has gaps"
    )
    refresh_cmd.add_argument("--catalog-folder", default="catalog")
    refresh_cmd.add_argument("--ratings-folder", default="ratings")
    refresh_cmd.add_argument(
        "--listing-name", default="movies", help="listing files are NAME_YEAR.csv"
    )
    refresh_cmd.add_argument("--first-year", type=int, default=YEARS[0])
    refresh_cmd.add_argument("--last-year", type=int, default=YEARS[-1])
    refresh_cmd.set_defaults(run=_refresh)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
