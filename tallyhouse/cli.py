"""The command line: one command per job, for whichever scheduler runs them.

The exit status is 0 on success, 3 when ``check`` finds nothing new and 4 when a critical quality
check fails.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.maintenance import corrections, layout, repairs
from tallyhouse.plans.daily import publish_models, run_daily
from tallyhouse.plans.deliveries import load_deliveries
from tallyhouse.plans.extract import check_for_new_orders
from tallyhouse.plans.load import LoadRules, run_load
from tallyhouse.plans.order_dates import DATE_HANDLING_MODES
from tallyhouse.plans.relational import import_database, sync_database
from tallyhouse.plans.setup import set_up_warehouse
from tallyhouse.plans.star import CUSTOMERS, PRODUCTS, TARGET_PERIODS
from tallyhouse.plans.watermark import read_watermark
from tallyhouse.quality.checks import QualityError
from tallyhouse.quality.gate import run_gate
from tallyhouse.quality.source_audits import quarantine_lines
from tallyhouse.runtime import build_session
from tallyhouse.schemas import COLUMNS, WAREHOUSE_TABLES
from tallyhouse.sources.database import Database
from tallyhouse.sources.feeds import SOURCE_FORMATS, Feeds, open_feeds
from tallyhouse.sources.tables import (
    find_tables,
    read_table,
    sandbox,
    resolve_table_columns,
    stream_table,
)
from tallyhouse.sources.warehouse import Change, Warehouse
from tallyhouse.streaming import matching, orders, reports
from tallyhouse.streaming.sink import WarehouseSink

log = logging.getLogger(__name__)

EXIT_NO_NEW_DATA = 3
EXIT_QUALITY_FAILED = 4

_QUERY_PACKAGES = (
    "plans models quality maintenance analytics learning streaming".split()
)

_CORRECTIONS = {
    "backfill": corrections.backfill_late_orders,
    "upsert": corrections.merge_orders,
    "history": corrections.rebuild_header_history,
    "quarantine": lambda change, feeds: quarantine_lines(
        change, feeds.details, feeds.orders
    ),
}
_REPAIRS = {
    "customers": lambda change, _: repairs.merge_members(change, CUSTOMERS),
    "products": lambda change, _: repairs.merge_members(change, PRODUCTS),
    "dates": lambda change, _: repairs.complete_date_dimension(change),
    "doubled-days": lambda change, options: _deduplicate_loads(change, options),
    "gate": lambda change, _: repairs.repair_critical_failures(change),
}
# For each stream: its job, the tables it follows, and the tables it reads as they are.
_STREAMS = {
    "route-orders": (orders.route_orders, ["raw_orders"], []),
    "star": (orders.load_star, ["raw_orders"], ["raw_order_details"]),
    "customers": (orders.track_customers, ["raw_orders"], []),
    "match-lines": (matching.match_lines, ["raw_orders", "raw_order_details"], []),
    "staging": (reports.maintain_staging, ["fact_orders"], []),
    "monthly-revenue": (
        reports.maintain_monthly_revenue,
        ["fact_orders"],
        ["dim_date"],
    ),
    "top-customers": (
        reports.maintain_top_customers,
        ["fact_orders"],
        ["dim_customers"],
    ),
    "line-quality": (reports.monitor_lines, ["raw_order_details"], ["dim_products"]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse, options.schema)
    if options.schema is None:
        warehouse = warehouse.with_last_schema()
    try:
        return options.run(warehouse, options) or 0
    except QualityError as error:
        log.error("%s", error)
        return EXIT_QUALITY_FAILED


def discover_queries(
    root: str = "tallyhouse", packages: Sequence[str] = _QUERY_PACKAGES
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions in the ``queries`` module of each package, by name."""
    modules = (import_module(f"{root}.{package}.queries") for package in packages)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(warehouse: Warehouse, options: Namespace) -> None:
    """Create the warehouse tables that are absent, optionally copying existing ones in."""
    spark, folder = warehouse.spark, options.copy_from
    names = find_tables(spark, folder, WAREHOUSE_TABLES) if folder else []
    set_up_warehouse(
        warehouse, {name: read_table(spark, folder, name) for name in names}
    )


def _check(warehouse: Warehouse, options: Namespace) -> int:
    """Tell whether any orders lie past the watermark, without changing anything."""
    headers = _open_source_feeds(sandbox(warehouse.spark), options).orders
    answer = check_for_new_orders(
        headers, read_watermark(warehouse.table("load_tracker"))
    ).first()
    _print_json(answer.asDict())
    return 0 if answer.has_new_data else EXIT_NO_NEW_DATA


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Append the orders past the watermark to the star schema."""
    load = run_load(warehouse.spark, **_build_load_settings(warehouse, options))
    _print_json({**load.figures(), "watermark": load.watermark})


def _deliveries(warehouse: Warehouse, options: Namespace) -> None:
    """Load the CSV files that were not loaded before, however late their orders are."""
    _print_json(asdict(load_deliveries(warehouse, options.source)))


def _gate(warehouse: Warehouse, _options: Namespace) -> None:
    """Run the quality gate on the whole warehouse."""
    run_gate(warehouse.snapshot()).require()


def _publish(warehouse: Warehouse, _options: Namespace) -> None:
    """Rebuild staging, the ranking view and both reports, without loading or gating."""
    publish_models(warehouse)


def _daily(warehouse: Warehouse, options: Namespace) -> None:
    """Load, run the quality gate and, if it passes, publish."""
    run = run_daily(warehouse.spark, **_build_load_settings(warehouse, options))
    _print_json({**run.load.figures(), "watermark": run.load.watermark})


def _correct(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill late orders, upsert the export, rebuild header history or quarantine bad lines."""
    feeds = _open_source_feeds(warehouse, options)
    with warehouse.change() as change:
        _CORRECTIONS[options.job](change, feeds)


def _repair(warehouse: Warehouse, options: Namespace) -> None:
    """Merge repeated members, complete the dates, undo doubled days or reopen the gate."""
    with warehouse.change() as change:
        for job in options.jobs:
            _REPAIRS[job](change, options)


def _deduplicate_loads(change: Change, options: Namespace) -> None:
    evidence = repairs.DoublingEvidence(options.min_percent, options.min_orders)
    for day in sorted(repairs.deduplicate_daily_loads(change, evidence).collect()):
        _print_json(day.asDict())


def _rollback(warehouse: Warehouse, options: Namespace) -> None:
    """Remove everything loaded for the days after a given one."""
    with warehouse.change() as change:
        removed = repairs.roll_back(change, options.to)
    _print_json(removed)


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite small fact files into few files per month."""
    with warehouse.change() as change:
        written = layout.compact_facts(change, options.file_mb * 1024 * 1024)
    _print_json({"files_written": written})


def _unused(warehouse: Warehouse, _options: Namespace) -> None:
    """List the folders that the latest commit no longer needs."""
    for folder in warehouse.unused_folders():
        print(folder)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export facts with their customer and product text, by year and month."""
    layout.export_mart(warehouse.snapshot(), options.to, options.month)


def _database(warehouse: Warehouse, options: Namespace) -> None:
    """Send a relational database the star's rows that it has not been sent yet."""
    _print_json({"tables_sent": sync_database(warehouse, _connect(warehouse, options))})


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Take over the tables and the watermark of a relational warehouse."""
    import_database(warehouse, _connect(warehouse, options))


def _connect(warehouse: Warehouse, options: Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(warehouse.spark, options.url, properties, options.connections)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Keep warehouse tables current from files as they arrive."""
    spark, (job, followed, fixed) = warehouse.spark, _STREAMS[options.job]
    streams = [
        stream_table(spark, options.source, name, options.max_files)
        for name in followed
    ]
    folder = _build_combined_data_dir(warehouse, options.source)
    tables = [read_table(spark, folder, name) for name in fixed]
    job(WarehouseSink(warehouse, options.every), *streams, *tables).awaitTermination()


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a report, an audit or a trial of any job. The warehouse is only read."""
    result = discover_queries()[options.name](
        warehouse.spark, _build_combined_data_dir(warehouse, options.source)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _resolve_source(options: Namespace) -> str | dict[str, str]:
    places = options.source
    return (
        places[0] if len(places) == 1 else dict(zip(Feeds._fields, places, strict=True))
    )


def _open_source_feeds(warehouse: Warehouse, options: Namespace) -> Feeds:
    return open_feeds(warehouse, _resolve_source(options), options.format)


def _build_load_settings(warehouse: Warehouse, options: Namespace) -> dict[str, Any]:
    return {
        "source": _resolve_source(options),
        "location": warehouse.location,
        "schema": warehouse.catalog.name if warehouse.catalog else None,
        "source_format": options.format,
        "rules": LoadRules(options.dates, options.target_period, options.hold_future),
    }


def _build_combined_data_dir(warehouse: Warehouse, source: str | None) -> str:
    """A data folder that shows the warehouse's tables and, beside them, those of ``source``."""
    if source is None:
        return warehouse.location
    spark = warehouse.spark
    tables = find_tables(spark, source, COLUMNS)
    if warehouse.snapshot().tables:
        tables |= find_tables(spark, warehouse.location, COLUMNS)
    with sandbox(spark).change() as change:
        for name, paths in tables.items():
            change.link(name, paths)
            change.tables[name].columns = resolve_table_columns(spark, name, paths)
    return change.warehouse.location


def _print_json(figures: dict[str, Any]) -> None:
    print(json.dumps(figures, default=str))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable,
        *,
        schema: bool = False,
        formats: Sequence[str] = (),
        epilog: str = "",
    ) -> Callable:
        """Add the command named after ``run``, and return the means to add its own arguments."""
        sub = commands.add_parser(
            run.__name__[1:],
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--warehouse", required=True, help="the warehouse's folder or URI"
        )
        sub.add_argument(
            "--schema", required=schema, help="the catalog schema to publish in"
        )
        if formats:
            places = (
                "one place that holds all feeds, or three: orders, details and targets"
            )
            sub.add_argument("--source", required=True, nargs="+", help=places)
            sub.add_argument("--format", choices=formats, default="parquet")
        return sub.add_argument

    command(_setup)(
        "--copy-from", help="a data folder with the tables of an earlier warehouse"
    )
    command(_check, formats=SOURCE_FORMATS)
    for run in (_load, _daily):
        add = command(run, schema=run is _daily, formats=SOURCE_FORMATS)
        add(
            "--dates",
            choices=DATE_HANDLING_MODES,
            default="strict",
            help="how to read order dates",
        )
        add(
            "--target-period",
            choices=TARGET_PERIODS,
            default="batch",
            help="how to date targets",
        )
        add(
            "--hold-future",
            action="store_true",
            help="hold back headers dated after arrival",
        )
    command(_deliveries)(
        "--source", required=True, help="a folder with a subfolder for each feed"
    )
    command(_gate)
    command(_publish, schema=True)
    command(_correct, formats=SOURCE_FORMATS)("job", choices=_CORRECTIONS)

    add = command(_repair)
    proof = repairs.DoublingEvidence()
    add("jobs", nargs="+", choices=_REPAIRS)
    add(
        "--min-percent",
        type=int,
        default=proof.min_percent,
        help="of a doubled day's lines",
    )
    add(
        "--min-orders",
        type=int,
        default=proof.min_orders,
        help="that repeat on a doubled day",
    )

    command(_rollback)(
        "--to", required=True, type=date.fromisoformat, help="the last day to keep"
    )
    command(_compact)("--file-mb", type=int, default=layout.FILE_BYTES // 1024 // 1024)
    command(_unused)

    add = command(_export)
    add("--to", required=True, help="the folder or URI to export to")
    add(
        "--month",
        action="append",
        type=_month,
        help="export only this month, as yyyy-mm",
    )

    for add in (command(_database), command(_import)):
        add("--url", required=True, help="a JDBC URL")
        add(
            "--properties",
            type=Path,
            help="a JSON file with credentials and other JDBC options",
        )
        add("--connections", type=int, default=8, help="parallel connections per table")

    add = command(_stream)
    add("job", choices=_STREAMS)
    add("--source", required=True, help="the data folder in which files arrive")
    add("--every", help="keep running with this interval, such as '1 minute'")
    add("--max-files", type=int, help="the most files to take in one micro-batch")

    queries = discover_queries()
    purposes = "".join(
        f"\n  {name}\n      {query.__doc__}" for name, query in queries.items()
    )
    add = command(_query, epilog=f"queries:{purposes}")
    add("name", choices=queries, metavar="name", help="one of the queries below")
    add(
        "--source", help="a data folder with the raw tables, for queries that need them"
    )
    add("--output", help="a new folder to write the result to, instead of showing it")
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
