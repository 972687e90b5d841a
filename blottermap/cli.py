"""Load offense downloads into a warehouse, build its marts, and export or query them."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from blottermap.operators.filters import NO_FILTERS, Filters
from blottermap.plans import history, mart_build, offense_ingest, serving
from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.plans.export import export_dashboard
from blottermap.plans.models import MartsNotBuiltError
from blottermap.plans.refresh import refresh
from blottermap.queries.catalog import discover_queries
from blottermap.session import build_session
from blottermap.sources.checks import DownloadValidationError, read_required_download
from blottermap.sources.landed import STREAMED_DOWNLOADS, LandingZone
from blottermap.sources.region import REGION_STATES
from blottermap.sources.tables import ParquetTableSource
from blottermap.storage.warehouse import ConcurrentWriteError, Warehouse
from blottermap.storage.yearly_csv import write_yearly_files
from blottermap.streaming.episodes import compact_episodes
from blottermap.streaming.jobs import STREAMS

log = logging.getLogger("blottermap")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for invalid input, write conflicts or missing marts, 2 for usage errors."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (DownloadValidationError, ConcurrentWriteError, MartsNotBuiltError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(result)
    return 0


def _ingest_offenses(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load offense files, replacing their years."""
    files = read_required_download(_get_download_source(spark, args), "offense_files")
    return offense_ingest.ingest_offenses(
        _warehouse(spark, args), files, args.years, args.full_refresh
    )


def _upsert_cases(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load offense files, replacing their cases."""
    files = read_required_download(_get_download_source(spark, args), "offense_files")
    return offense_ingest.upsert_cases(_warehouse(spark, args), files, args.years)


def _append_history(spark: SparkSession, args: argparse.Namespace) -> object:
    """Add new offense files to the history of all published records."""
    files = read_required_download(_get_download_source(spark, args), "offense_files")
    return history.extend_history(_warehouse(spark, args), files)


def _export_offenses(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write the offenses as one CSV file per year, as they are or as the history had them at some time."""
    warehouse = _warehouse(spark, args)
    offenses = (
        history.offenses_as_of(warehouse, args.as_of)
        if args.as_of
        else warehouse.read("offenses")
    )
    return (
        "\n".join(
            write_yearly_files(offenses, args.output, args.as_of or datetime.now(UTC))
        )
        or None
    )


def _ingest_dimensions(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load boundaries, label points, census vintages and weather."""
    return ingest_dimensions(
        _warehouse(spark, args),
        _get_download_source(spark, args),
        args.full_refresh,
        args.states,
    )


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> object:
    """Rebuild the marts and the dashboard's other tables."""
    mart_build.build_marts(_warehouse(spark, args), mart_build.DASHBOARD_TABLES)
    return "Built " + ", ".join(table.name for table in mart_build.DASHBOARD_TABLES)


def _update_zone_mart(spark: SparkSession, args: argparse.Namespace) -> object:
    """Rewrite only the months of the zone mart that offense loads have touched."""
    months = mart_build.update_zone_mart(_warehouse(spark, args))
    return (
        "Rebuilt the whole mart"
        if months is None
        else f"Updated {len(months)} month(s)"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run both ingests and then the mart build."""
    warehouse = _warehouse(spark, args)
    downloads = _get_download_source(spark, args)
    return refresh(
        warehouse,
        downloads,
        args.years,
        args.full_refresh,
        args.states,
        mart_build.DASHBOARD_TABLES,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write every dashboard answer as a JSON document."""
    return f"Wrote {len(export_dashboard(_warehouse(spark, args), args.output, _build_filters(args)))} documents"


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from arriving rows or files."""
    stream = STREAMS[args.name]
    stream.start(
        _get_download_source(spark, args).stream(stream.reads),
        _warehouse(spark, args),
        args.every,
    ).awaitTermination()


def _compact_episodes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Shrink the log of the address-episodes stream to the current episodes."""
    compact_episodes(_warehouse(spark, args))


def _list_unreferenced_folders(spark: SparkSession, args: argparse.Namespace) -> object:
    """List the folders that the newest version of the warehouse no longer uses."""
    return "\n".join(_warehouse(spark, args).unreferenced_folders()) or None


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables, or answer it from the built marts of a warehouse."""
    if args.warehouse and args.name in serving.DASHBOARD_QUERIES:
        result = serving.run_dashboard_query(
            Warehouse(spark, args.warehouse), args.name, _build_filters(args)
        )
    else:
        options = (
            {}
            if _build_filters(args) == NO_FILTERS
            else {"filters": _build_filters(args)}
        )
        result = discover_queries()[args.name](
            spark, args.tables or args.warehouse, **options
        )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        ParquetTableSource(spark, args.base) if args.base else None,
    )


def _get_download_source(
    spark: SparkSession, args: argparse.Namespace
) -> LandingZone | ParquetTableSource:
    return (
        LandingZone(spark, args.landed)
        if args.landed
        else ParquetTableSource(spark, args.tables)
    )


def _build_filters(args: argparse.Namespace) -> Filters:
    return Filters(*(getattr(args, field.name, None) for field in fields(Filters)))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _validate_args(args: argparse.Namespace) -> None:
    """Run the argument checks that argparse cannot express, before starting a Spark session."""
    is_filtered = _build_filters(args) != NO_FILTERS
    if (
        args.run is _run_query
        and is_filtered
        and "filters" not in signature(discover_queries()[args.name]).parameters
    ):
        raise ValueError(f"{args.name} takes no filters")
    if (
        args.run is _stream
        and args.landed
        and STREAMS[args.name].reads not in STREAMED_DOWNLOADS
    ):
        raise ValueError(f"{args.name} reads offense rows, so it needs --tables")


def _build_parser() -> argparse.ArgumentParser:
    warehouse, downloads, years, states, full_refresh, filters = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables that the jobs write"
    )
    warehouse.add_argument(
        "--base", help="folder of <table>.parquet that the warehouse starts out as"
    )
    download_source = downloads.add_mutually_exclusive_group(required=True)
    download_source.add_argument(
        "--landed",
        help="folder of landed files, with one subfolder per kind of download",
    )
    download_source.add_argument(
        "--tables", help="folder that holds the input as <table>.parquet"
    )
    years.add_argument(
        "--years",
        nargs="+",
        help="report years to load (default: all that were downloaded)",
    )
    states.add_argument(
        "--states",
        nargs="+",
        default=REGION_STATES,
        help="two-digit codes of the region's states",
    )
    full_refresh.add_argument(
        "--full-refresh", action="store_true", help="replace whole tables"
    )
    filters.add_argument("--start-month", metavar="YYYY-MM")
    filters.add_argument("--end-month", metavar="YYYY-MM")
    filters.add_argument("--neighborhood")
    filters.add_argument("--category")

    parser = argparse.ArgumentParser(prog="blottermap", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, warehouse, downloads, years, states, full_refresh)
    add_command(
        "ingest-offenses", _ingest_offenses, warehouse, downloads, years, full_refresh
    )
    add_command("upsert-cases", _upsert_cases, warehouse, downloads, years)
    add_command("extend-history", _append_history, warehouse, downloads)
    export_parser = add_command("export-offenses", _export_offenses, warehouse)
    export_parser.add_argument("--output", required=True, help="folder of CSV files")
    export_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="a time such as 2026-04-06T09:00, by default in UTC",
    )
    add_command(
        "ingest-dimensions",
        _ingest_dimensions,
        warehouse,
        downloads,
        states,
        full_refresh,
    )
    add_command("build-marts", _build_marts, warehouse)
    add_command("update-zone-mart", _update_zone_mart, warehouse)
    add_command("export", _export, warehouse, filters).add_argument(
        "--output", required=True, help="folder of documents"
    )
    stream_parser = add_command("stream", _stream, warehouse, downloads)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running with this interval, such as "5 minutes"'
    )
    add_command("compact-episodes", _compact_episodes, warehouse)
    add_command("unreferenced", _list_unreferenced_folders, warehouse)
    query_parser = add_command("query", _run_query, filters)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_source = query_parser.add_mutually_exclusive_group(required=True)
    query_source.add_argument(
        "--tables", help="folder that holds the input as <table>.parquet"
    )
    query_source.add_argument(
        "--warehouse", help="warehouse whose marts have been built"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show the first rows)",
    )
    return parser
