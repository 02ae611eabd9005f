"""Run the warehouse's jobs from the command line.

A LOCATION is a folder of Parquet tables, `csv:FOLDER`, `catalog:DATABASE` or a JDBC URL.
"""

import argparse
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.forecasting.models import MAX_HORIZON, METHODS
from starmart.functions.names import snake_case
from starmart.operators.columns import decimals_to_doubles
from starmart.operators.quality import integrity_report
from starmart.operators.selection import Selection, dashboard_filters
from starmart.operators.star_sales import enrich_sales
from starmart.plans import reports
from starmart.plans.audit import audit_warehouse
from starmart.plans.imports import import_fact, load_typed
from starmart.plans.incremental import refresh_changes, refresh_year
from starmart.plans.merge import merge_sources
from starmart.plans.refresh import run_etl, run_unified_etl
from starmart.plans.warehouse import copy_warehouse, describe_warehouse, read_warehouse
from starmart.queries.definitions import discover_jobs
from starmart.runtime.errors import summarize_error
from starmart.runtime.session import build_session
from starmart.schemas import PRIMARY_STAR
from starmart.sources.extract import extract_tables, list_tables, preview_table
from starmart.sources.jdbc import JdbcDatabase
from starmart.sources.stores import (
    CatalogDatabase,
    CsvFolder,
    ParquetFolder,
    TableStore,
)
from starmart.sources.systems import PrimarySource, SecondarySource
from starmart.streaming import inputs, loads, summaries

_LOCATIONS = ("source", "primary", "secondary", "staging", "warehouse")
_SUMMARIES = {
    "monthly-revenue": summaries.MonthlyRevenue,
    "year-kpis": summaries.YearKpis,
    "category-forecasts": summaries.CategoryForecasts,
}

logger = logging.getLogger(__name__)


def open_table_store(
    spark: SparkSession,
    location: str,
    jdbc_options: Mapping[str, str] | None = None,
    splittable_tables: Sequence[str] = (),
) -> TableStore:
    scheme, _, target = location.partition(":")
    if scheme == "jdbc":
        return JdbcDatabase(spark, location, jdbc_options)
    if scheme == "catalog":
        return CatalogDatabase(spark, target)
    if scheme == "csv":
        return CsvFolder(spark, target, splittable=splittable_tables)
    return ParquetFolder(spark, location)


def _show_rows(df: DataFrame, args: argparse.Namespace) -> None:
    decimals_to_doubles(df).show(args.show, truncate=False)


def _selection_from_args(args: argparse.Namespace) -> Selection:
    return Selection(args.year, args.category, args.product)


def _cmd_tables(args: argparse.Namespace) -> None:
    """List the user tables of a source."""
    print(*list_tables(args.source), sep="\n")


def _cmd_preview(args: argparse.Namespace) -> None:
    """Show the first rows of a table."""
    _show_rows(preview_table(args.source, args.table, args.rows, args.order_by), args)


def _cmd_extract(args: argparse.Namespace) -> int:
    """Export every user table of a source as CSV. Exits with 1 if any table failed."""
    manifest = extract_tables(args.source, args.out_dir)
    _show_rows(manifest, args)
    return 0 if manifest.filter("failed").isEmpty() else 1


def _cmd_check(args: argparse.Namespace) -> None:
    """Count primary source rows that would cause null keys, null totals or duplicated revenue."""
    _show_rows(integrity_report(PrimarySource.discover(args.primary).extracted()), args)


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Build the star schema from one or both sources and overwrite the warehouse."""
    primary = PrimarySource.discover(args.primary)
    if args.secondary:
        secondary = SecondarySource.discover(args.secondary)
        star = run_unified_etl(primary, secondary, args.warehouse, args.export_dir)
    else:
        star = run_etl(primary, args.warehouse)
    _show_rows(describe_warehouse(star), args)


def _cmd_refresh_year(args: argparse.Namespace) -> None:
    """Update the dimensions and reload one year of the fact table, by default the latest."""
    star = refresh_year(PrimarySource.discover(args.primary), args.warehouse, args.year)
    _show_rows(describe_warehouse(star), args)


def _cmd_update(args: argparse.Namespace) -> None:
    """Update the dimensions and reload each year of the fact table that differs from the source."""
    star = refresh_changes(PrimarySource.discover(args.primary), args.warehouse)
    _show_rows(describe_warehouse(star), args)


def _cmd_audit(args: argparse.Namespace) -> int:
    """Report the orders whose stored lines differ from the source. Exits with 1 if any do."""
    mismatched_orders = audit_warehouse(
        PrimarySource.discover(args.primary), args.warehouse, args.out_dir
    )
    _show_rows(mismatched_orders, args)
    return 0 if mismatched_orders.isEmpty() else 1


def _cmd_load_typed(args: argparse.Namespace) -> None:
    """Load every export as a table with inferred column types."""
    for name, df in load_typed(args.source, args.warehouse).items():
        print(name, df.schema.toDDL(), sep=": ")


def _cmd_import_fact(args: argparse.Namespace) -> None:
    """Import an external fact table and conform it to the warehouse schema."""
    _show_rows(
        import_fact(
            args.source.read(args.table), _parse_key_values(args.map), args.warehouse
        ),
        args,
    )


def _cmd_load(args: argparse.Namespace) -> None:
    """Copy the star schema tables from staging into the warehouse."""
    _show_rows(describe_warehouse(copy_warehouse(args.staging, args.warehouse)), args)


def _merge(args: argparse.Namespace) -> None:
    """Append the secondary source's order lines, unchanged, to the stored primary fact table."""
    merged_df = merge_sources(args.warehouse, SecondarySource.discover(args.secondary))
    _show_rows(merged_df.groupBy("source").count(), args)


def _cmd_filters(args: argparse.Namespace) -> None:
    """List the years, categories and products that can be selected."""
    sales = enrich_sales(read_warehouse(args.warehouse))
    _show_rows(dashboard_filters(sales, sales).orderBy("filter_name", "row_no"), args)


def _cmd_dashboard(args: argparse.Namespace) -> None:
    """Show the KPI cards and chart data for the selected filters."""
    dashboard = reports.build_dashboard(
        read_warehouse(args.warehouse), _selection_from_args(args)
    )
    _show_rows(dashboard.kpis, args)
    _show_rows(dashboard.months.orderBy("year_month"), args)
    _show_rows(dashboard.products, args)
    _show_rows(dashboard.categories.orderBy("category_name"), args)
    if args.report_dir:
        reports.write_selection_report(dashboard.kpis, args.report_dir)


def _cmd_kpi_report(args: argparse.Namespace) -> None:
    """Write the warehouse's KPI report and the data for its two charts."""
    _show_rows(
        reports.write_kpi_report(read_warehouse(args.warehouse), args.out_dir), args
    )


def _cmd_forecast(args: argparse.Namespace) -> None:
    """Export a monthly revenue forecast as CSV, using all years unless filters are given."""
    has_selection = args.year is not None or args.category or args.product
    star = read_warehouse(args.warehouse)
    selection = _selection_from_args(args) if has_selection else None
    if args.history:
        forecast_df = reports.forecast_panel(
            star, args.out_dir, selection, [args.method], args.horizon
        )
    else:
        sales = enrich_sales(star, selection)
        forecast_df = reports.export_forecast(
            sales, args.out_dir, args.method, args.horizon
        )
    _show_rows(forecast_df.orderBy("year_month"), args)


def _cmd_job(args: argparse.Namespace) -> None:
    """Run a predefined job on a folder containing both sources as Parquet."""
    result = discover_jobs()[args.name](args.spark, args.source_dir)
    if args.out_dir:
        ParquetFolder(args.spark, args.out_dir).write(args.name, result)
    else:
        _show_rows(result, args)


def _cmd_stream_summary(args: argparse.Namespace) -> None:
    """Incrementally update a summary table from a landing folder of order lines."""
    job = _SUMMARIES[args.figures](PrimarySource.discover(args.primary), args.out_dir)
    job.start(
        inputs.line_stream(args.spark, args.landing), args.every
    ).awaitTermination()


def _cmd_stream_fact(args: argparse.Namespace) -> None:
    """Stream incoming order lines into a fact table using the warehouse's dimension keys."""
    dimensions = read_warehouse(args.warehouse, PRIMARY_STAR).dimensions
    job = loads.FactLoad(
        PrimarySource.discover(args.primary).orders, dimensions, args.out_dir
    )
    job.start(
        inputs.line_stream(args.spark, args.landing), args.every
    ).awaitTermination()


def _cmd_stream_exports(args: argparse.Namespace) -> None:
    """Upsert order lines from incoming CSV exports so that each is stored once."""
    job = loads.SecondaryLineUpsert(
        SecondarySource.discover(args.secondary).orders, args.out_dir
    )
    multiline = "order_details" not in map(snake_case, args.split_csv)
    stream_df = inputs.export_stream(args.spark, args.landing, multiline=multiline)
    job.start(stream_df, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where an error arose"
    )
    parser.add_argument(
        "--jdbc-properties", type=Path, help="file of key=value lines for JDBC"
    )
    parser.add_argument(
        "--split-csv",
        action="append",
        default=[],
        metavar="TABLE",
        help="read this CSV table's files in parallel; its values must not hold line breaks",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="most rows to print of a result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(
                argument, help="LOCATION" if argument in _LOCATIONS else None
            )
        return subparser

    def add_selection_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument("--year", type=int, help="default: the latest")
        subparser.add_argument(
            "--category", action="append", default=[], help="may be repeated"
        )
        subparser.add_argument(
            "--product", action="append", default=[], help="may be repeated"
        )
        return subparser

    add_command("tables", _cmd_tables, "source")
    preview_parser = add_command("preview", _cmd_preview, "source", "table")
    preview_parser.add_argument("--rows", type=int, default=10)
    preview_parser.add_argument("--order-by", metavar="COLUMN")
    add_command("extract", _cmd_extract, "source", "out_dir")
    add_command("check", _cmd_check, "primary")
    refresh_parser = add_command("refresh", _cmd_refresh, "primary", "warehouse")
    refresh_parser.add_argument(
        "--secondary", metavar="LOCATION", help="build the unified star"
    )
    refresh_parser.add_argument(
        "--export-dir", help="export the secondary source to this folder first"
    )
    add_command("refresh-year", _cmd_refresh_year, "primary", "warehouse").add_argument(
        "--year", type=int
    )
    add_command("update", _cmd_update, "primary", "warehouse")
    add_command("audit", _cmd_audit, "primary", "warehouse", "out_dir")
    add_command("load-typed", _cmd_load_typed, "source", "warehouse")
    import_parser = add_command(
        "import-fact", _cmd_import_fact, "source", "table", "warehouse"
    )
    import_parser.add_argument(
        "--map", action="append", default=[], metavar="HEADER=COLUMN"
    )
    add_command("load", _cmd_load, "staging", "warehouse")
    add_command("merge", _merge, "secondary", "warehouse")
    add_command("filters", _cmd_filters, "warehouse")
    dashboard_parser = add_selection_args(
        add_command("dashboard", _cmd_dashboard, "warehouse")
    )
    dashboard_parser.add_argument(
        "--report-dir", help="also write the cards as today's text report"
    )
    add_command("kpi-report", _cmd_kpi_report, "warehouse", "out_dir")
    forecast_parser = add_selection_args(
        add_command("forecast", _cmd_forecast, "warehouse", "out_dir")
    )
    forecast_parser.add_argument("--method", choices=METHODS, default="linear")
    forecast_parser.add_argument(
        "--horizon", type=int, default=12, help=f"1 to {MAX_HORIZON} months"
    )
    forecast_parser.add_argument(
        "--history", action="store_true", help="show the months so far too"
    )
    job_parser = add_command("job", _cmd_job)
    job_parser.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument("source_dir")
    job_parser.add_argument(
        "--out-dir", help="write the result there as Parquet instead of showing it"
    )

    summary_parser = add_command(
        "stream-summary", _cmd_stream_summary, "primary", "landing", "out_dir"
    )
    summary_parser.add_argument("--figures", choices=_SUMMARIES, required=True)
    fact_parser = add_command(
        "stream-fact", _cmd_stream_fact, "primary", "warehouse", "landing", "out_dir"
    )
    exports_parser = add_command(
        "stream-exports", _cmd_stream_exports, "secondary", "landing", "out_dir"
    )
    for stream_parser in (summary_parser, fact_parser, exports_parser):
        stream_parser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
    return parser


def _parse_key_values(lines: Iterable[str]) -> dict[str, str]:
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {key.strip(): value.strip() for key, value in pairs}


def _run_command(args: argparse.Namespace, spark: SparkSession | None) -> int:
    locations = {
        name: value for name in _LOCATIONS if (value := getattr(args, name, None))
    }
    properties = (
        args.jdbc_properties.read_text(encoding="utf-8") if args.jdbc_properties else ""
    )
    if spark is None:
        # Spark's default in-memory catalog does not persist after the command exits.
        uses_catalog = any(
            location.startswith("catalog:") for location in locations.values()
        )
        settings = {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}
        spark = build_session(args.master, settings | _parse_key_values(args.conf))
    args.spark = spark
    jdbc_options = _parse_key_values(properties.splitlines())
    for name, location in locations.items():
        setattr(
            args, name, open_table_store(spark, location, jdbc_options, args.split_csv)
        )
    return args.run(args) or 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return _run_command(args, spark)
    except Exception as error:
        logger.error(summarize_error(error), exc_info=args.traceback)
        return 1
