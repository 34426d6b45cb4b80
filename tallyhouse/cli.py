"""Command-line interface: ``python -m tallyhouse``, or ``spark-submit tallyhouse/__main__.py`` on a cluster."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries
from tallyhouse.incremental.addresses import AddressHistory
from tallyhouse.incremental.financials import FinancialFact
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.orders import LatestAmazonOrders, OrderFact
from tallyhouse.incremental.sales import DailySales, ProductVelocity
from tallyhouse.incremental.settlements import SettlementMatches
from tallyhouse.incremental.sketches import DailyCustomerSketches
from tallyhouse.incremental.warehouse import IncrementalWarehouse
from tallyhouse.plans import catalog, corrections, refresh
from tallyhouse.plans.validation import ValidationError
from tallyhouse.queries.quality import data_expectations
from tallyhouse.session import build_session, materialize
from tallyhouse.sources.audit import audit_drop_folder
from tallyhouse.sources.dropfolder import DropFolder
from tallyhouse.sources.tables import read_product_master, scan_table
from tallyhouse.sources.warehouse import BRONZE, LAYERS, Warehouse
from tallyhouse.streaming.customers import CustomerProfiles
from tallyhouse.streaming.exports import ExportIngestion
from tallyhouse.streaming.refunds import RefundTotals
from tallyhouse.streaming.stores import follow

log = logging.getLogger(__name__)

_PRODUCT_DEPENDENT_STORES = {
    "fact-orders": OrderFact,
    "fact-financials": FinancialFact,
    "daily-sales": DailySales,
    "product-velocity": ProductVelocity,
}
_STANDALONE_STORES = {
    "latest-amazon-orders": LatestAmazonOrders,
    "address-history": AddressHistory,
    "settlement-matches": SettlementMatches,
    "customer-sketches": DailyCustomerSketches,
}
_STREAM_JOBS = {
    "exports": ExportIngestion,
    "refund-totals": RefundTotals,
    "customer-profiles": CustomerProfiles,
}
_CORRECTIONS = {
    "exchange-rates": corrections.restate_exchange_rates,
    "product-mapping": corrections.backfill_products,
}
_TABLES_HELP = (
    "a warehouse, a folder of landed Parquet tables, or catalog:NAMESPACE,..."
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``tallyhouse.queries``, keyed by name."""
    module_infos = (
        info for info in pkgutil.iter_modules(queries.__path__) if not info.ispkg
    )
    return get_public_functions(
        [import_module(f"{queries.__name__}.{info.name}") for info in module_infos]
    )


def get_public_functions(modules: Sequence[ModuleType]) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name. Imported functions are excluded."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_available_queries().items()):
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    try:
        result = options.run(spark, options)
    except refresh.LayerFailed:
        log.exception(
            "the refresh stopped; fix the cause and run it again with --resume"
        )
        return 1
    except ValidationError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(options.rows, truncate=60)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Multi-channel commerce analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--conf",
        help="a Spark setting, in place of this library's default",
        **assignment_kwargs,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=sorted(get_available_queries()), metavar="name"
    )
    query_cmd.add_argument("--tables", required=True, help=_TABLES_HELP)
    query_cmd.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query_cmd.add_argument(
        "--set", help="a parameter of the query", **assignment_kwargs
    )

    check_cmd = add_command("check", _check)
    check_cmd.add_argument("--tables", required=True, help=_TABLES_HELP)
    check_cmd.add_argument(
        "--allow",
        action="append",
        default=[],
        metavar="RULE",
        help="a rule that may be violated",
    )

    add_command("audit", _audit).add_argument(
        "--source", required=True, help="drop folder"
    )

    refresh_cmd = add_command("refresh", _refresh)
    refresh_cmd.add_argument("--source", help="drop folder")
    refresh_cmd.add_argument(
        "--rates", help="Parquet table of exchange rates to store beside the raw tables"
    )
    start_group = refresh_cmd.add_mutually_exclusive_group()
    start_group.add_argument("--from-layer", choices=LAYERS, default=BRONZE)
    start_group.add_argument(
        "--resume", action="store_true", help="start where the last run stopped"
    )

    land_cmd = add_command("land", _land)
    land_cmd.add_argument("--source", required=True, help="drop folder")

    update_cmd = add_command("update", _update)
    update_cmd.add_argument("--source", required=True, help="drop folder")
    update_cmd.add_argument(
        "--products", required=True, help="product master, as Parquet or CSV"
    )

    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument(
        "--source", required=True, help="catalog namespace of the raw tables"
    )
    publish_cmd.add_argument(
        "--target",
        required=True,
        help="catalog namespace for the star schema and the marts",
    )

    correct_cmd = add_command("correct", _correct)
    correct_cmd.add_argument("correction", choices=_CORRECTIONS)
    for subparser in (refresh_cmd, correct_cmd):
        subparser.add_argument(
            "--format", default="parquet", help="file format of the tables"
        )
        subparser.add_argument(
            "--database", help="catalog database in which to keep a view of each table"
        )

    show_cmd = add_command("show", _show)
    show_cmd.add_argument(
        "table", help="a published table, such as report_top_products"
    )

    history_cmd = add_command("history", _history)

    merge_cmd = add_command("merge", _merge)
    merge_cmd.add_argument(
        "store", choices=[*_PRODUCT_DEPENDENT_STORES, *_STANDALONE_STORES]
    )
    merge_cmd.add_argument(
        "--tables", required=True, help="folder with the load's landed Parquet tables"
    )
    merge_cmd.add_argument(
        "--load-id", required=True, help="a load whose id is already applied is skipped"
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument(
        "store",
        choices=[*_PRODUCT_DEPENDENT_STORES, *_STANDALONE_STORES, *_STREAM_JOBS],
    )
    stream_cmd.add_argument(
        "--source", required=True, help="landing area; for exports, the drop folder"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    for subparser in (
        refresh_cmd,
        land_cmd,
        update_cmd,
        correct_cmd,
        show_cmd,
        history_cmd,
        merge_cmd,
        stream_cmd,
    ):
        subparser.add_argument(
            "--target", required=True, help="location of the stored tables"
        )
    for subparser in (refresh_cmd, merge_cmd, stream_cmd):
        subparser.add_argument("--products", help="product master, as Parquet or CSV")
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a built-in query."""
    query = get_available_queries()[options.name]
    result = query(
        spark, options.tables, **_parse_query_parameters(query, dict(options.set))
    )
    return result.write.parquet(options.output) if options.output else result


def _parse_query_parameters(
    query: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse string parameter values according to the query's type hints."""
    type_hints = list(get_type_hints(query).items())[2:-1]
    parsers = {
        name: parser
        for name, type_hint in type_hints
        if (parser := _get_type_parser(type_hint))
    }
    if unknown := raw_params.keys() - parsers.keys():
        raise SystemExit(
            f"{query.__name__} has no parameter {min(unknown)}; it takes: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in raw_params.items()}


def _get_type_parser(type_hint: object) -> Callable[[str], object] | None:
    """Return a string parser for a plain, optional or comma-separated sequence type, or None if unsupported."""
    if not (type_args := get_args(type_hint)):
        return {date: date.fromisoformat, int: int, str: str}.get(type_hint)
    parse = _get_type_parser(type_args[0])
    return (
        (lambda text: tuple(map(parse, text.split(","))))
        if parse and get_origin(type_hint) is Sequence
        else parse
    )


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the data quality checks and fail on any violated rule not listed in --allow."""
    results = materialize(data_expectations(spark, options.tables), "expectations")
    results.orderBy("passed", "rule_name").show(options.rows, truncate=False)
    if violated_rules := {
        rule.rule_name for rule in results.collect() if not rule.passed
    } - set(options.allow):
        raise ValidationError(f"violated rules: {', '.join(sorted(violated_rules))}")


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show drop folder files with a bad status, malformed rows, schema drift or duplicate content."""
    audit_df = audit_drop_folder(DropFolder(spark, options.source))
    return audit_df.filter(
        "status != 'ok' OR malformed_count + size(missing_columns) + size(extra_columns) > 0 OR copy_of IS NOT NULL"
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the raw tables, star schema and marts."""
    warehouse = Warehouse(spark, options.target, options.format, options.database)
    products = (
        read_product_master(spark, options.products) if options.products else None
    )
    rates = spark.read.parquet(options.rates) if options.rates else None
    if options.resume:
        return refresh.resume(warehouse, options.source, products, rates)
    return refresh.refresh(
        warehouse, options.source, products, options.from_layer, rates
    )


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update the thirteen warehouse tables from new files only, in a separate store."""
    warehouse = IncrementalWarehouse(
        spark, options.target, read_product_master(spark, options.products)
    )
    log.info("took in %d new files", warehouse.take_in(options.source))
    return warehouse.read()


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the star schema and marts from raw catalog tables and publish them to the catalog."""
    return catalog.publish(spark, options.source, options.target)


def _correct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Restate a warehouse at historical exchange rates, or backfill products for its unmapped lines."""
    return _CORRECTIONS[options.correction](
        Warehouse(spark, options.target, options.format, options.database)
    )


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a warehouse table or report."""
    return Warehouse(spark, options.target).table(options.table)


def _land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild only the raw tables."""
    return refresh.ingest_exports(Warehouse(spark, options.target), options.source)


def _history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the refresh history of each layer, newest first."""
    return (
        Warehouse(spark, options.target)
        .history()
        .orderBy("run", "recorded_at", ascending=False)
    )


def _open_store(spark: SparkSession, options: Namespace) -> IncrementalStore:
    if options.store in _STANDALONE_STORES:
        return _STANDALONE_STORES[options.store](spark, options.target)
    if not options.products:
        raise SystemExit(f"{options.store} needs --products")
    return _PRODUCT_DEPENDENT_STORES[options.store](
        spark, options.target, read_product_master(spark, options.products)
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge one load into an incremental store."""
    store = _open_store(spark, options)
    load = Load(
        options.load_id,
        {feed: scan_table(spark, options.tables, feed) for feed in store.feeds},
    )
    log.info(
        "load %s %s",
        load.load_id,
        "is applied" if store.apply(load) else "was already applied",
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a store."""
    if options.store in _STREAM_JOBS:
        query = _STREAM_JOBS[options.store](spark, options.target).follow(
            options.source, options.every
        )
    else:
        query = follow(_open_store(spark, options), options.source, options.every)
    query.awaitTermination()
