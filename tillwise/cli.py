"""Command-line interface with one subcommand per job, plus ``report`` for the built-in reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwise.config import (
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CustomerRules,
    DateRange,
    ReportingPeriod,
)
from tillwise.customers.cleaning import DateParseError
from tillwise.plans import crm, feeds, finance, pages
from tillwise.plans.queries import ACCOUNTING_TABLES
from tillwise.reports import REPORTS
from tillwise.session import build_session
from tillwise.sources import schemas
from tillwise.sources.exports import scan_export_lines, scan_purchases
from tillwise.sources.pages import scan_pages
from tillwise.sources.replay import read_parquet_stream
from tillwise.sources.store import TableStore, replace
from tillwise.sources.tables import (
    MissingColumnsError,
    validate_table_columns,
    scan_parquet,
)
from tillwise.streaming import customers, orders, stock
from tillwise.streaming.sink import process_available_data


@dataclass(frozen=True)
class Job:
    """A job's entry point and input tables. ``run`` takes the store, then the streams, then the batch inputs."""

    run: Callable[..., DataStreamWriter | None]
    inputs: Sequence[str] = ()
    streams: Sequence[str] = ()


BOTH_PAGES = ["order_pages", "product_pages"]
BOTH_FEEDS = ["order_docs", "product_docs"]
JOBS = {
    "customer-profile": Job(crm.write_customer_profile, ["purchases"]),
    "clean-purchases": Job(crm.write_clean_purchases, ["purchases"]),
    "load-exports": Job(crm.load_export_files, ["purchase_csv"]),
    "load-exports-by-heading": Job(crm.load_exports_by_heading, ["purchase_csv"]),
    "add-nightly-exports": Job(crm.add_nightly_exports, ["purchases"]),
    "refresh-profile": Job(crm.refresh_customer_profile, ["purchases", "purchase_csv"]),
    "customer-outlook": Job(crm.write_customer_outlook, ["purchases"]),
    "validate-pages": Job(pages.write_page_validation, BOTH_PAGES),
    "product-catalog": Job(pages.write_product_catalog, ["product_pages"]),
    "price-list": Job(pages.write_price_list, ["product_pages"]),
    "orders": Job(pages.write_orders, ["order_pages"]),
    "order-lines": Job(pages.write_order_lines, BOTH_PAGES),
    "publish": Job(pages.write_model_tables, BOTH_PAGES),
    "dashboard": Job(pages.refresh_dashboard, BOTH_PAGES),
    "merge-orders": Job(feeds.merge_orders, ["order_docs"]),
    "merge-products": Job(feeds.merge_products, ["product_docs"]),
    "merge-history": Job(feeds.merge_variant_history, ["product_docs"]),
    "sales-facts": Job(feeds.write_sales_facts, BOTH_FEEDS),
    "refund-lines": Job(finance.write_refund_lines, ["refund_docs", "order_docs"]),
    "profitability": Job(
        finance.write_profitability, [*ACCOUNTING_TABLES, "product_docs"]
    ),
    "close-months": Job(finance.close_months, ACCOUNTING_TABLES),
    "stream-customer-value": Job(customers.track_customer_value, streams=["purchases"]),
    "stream-churn-spells": Job(customers.track_churn_spells, streams=["purchases"]),
    "stream-order-lines": Job(
        orders.append_order_lines, ["product_pages"], streams=["order_pages"]
    ),
    "stream-daily-orders": Job(orders.track_daily_orders, streams=["order_docs"]),
    "stream-launches": Job(
        orders.track_launch_performance, ["product_docs"], streams=["order_docs"]
    ),
    "stream-stock-alerts": Job(stock.track_stock_alerts, streams=["product_docs"]),
    "stream-oversell-alerts": Job(stock.track_oversell_alerts, streams=BOTH_FEEDS),
}

# Input tables that can also be read from text files, mapped to (reader, format name).
TEXT_READERS = {
    "purchases": (scan_purchases, "csv"),
    "purchase_csv": (scan_export_lines, "csv"),
    "order_pages": (scan_pages, "jsonl"),
    "product_pages": (scan_pages, "jsonl"),
}

# Options with no global default. When one is omitted, each job or report that accepts it uses its own default.
OPTIONS = {
    "products": {
        "metavar": "CONDITION",
        "help": "SQL on the catalog's columns, e.g. \"product_type = 'Tea'\"",
    },
    "compare_by": {"choices": ["week", "month", "quarter", "year"]},
    "cutoff": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the first day to forecast",
    },
    "days": {
        "type": DateRange.parse,
        "metavar": "FIRST..LAST",
        "help": "the days to report on",
    },
    "base_days": {
        "type": DateRange.parse,
        "metavar": "FIRST..LAST",
        "help": "the days to compare them with",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or report, then print the paths of its output tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "report":
        for name in (
            _get_provided_options(args).keys()
            - inspect.signature(REPORTS[args.name]).parameters.keys()
        ):
            parser.error(f"{args.name} takes no {_to_cli_flag(name)}")
    logging.basicConfig()
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    store = TableStore(spark, args.output)
    try:
        if args.command == "report":
            validate_table_columns(spark, args.data_dir)
            report_df = REPORTS[args.name](
                spark, args.data_dir, **_resolve_settings(REPORTS[args.name], args)
            )
            store.commit(
                {args.name: replace(report_df, file_format=args.output_format)}
            )
        else:
            _run_job(JOBS[args.command], store, args)
    except (MissingColumnsError, DateParseError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.views_in:
        store.create_views(args.views_in)
    for table in store.tables():
        print(table, *store.folders(table), sep="\t")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the first line of each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer and product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.run).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for table in (*job.streams, *job.inputs):
            job_parser.add_argument(_to_cli_flag(table), required=True, metavar="PATH")
        for table in set(job.inputs) & set(TEXT_READERS):
            job_parser.add_argument(
                _to_cli_flag(f"{table}_format"),
                choices=["parquet", TEXT_READERS[table][1]],
                default="parquet",
            )
        if job.streams:
            job_parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, e.g. '5 minutes'; else catch up",
            )
            job_parser.add_argument("--files-per-batch", type=int, metavar="N")
        _add_options(job_parser, inspect.signature(job.run).parameters)

    report_parser = subparsers.add_parser(
        "report", help="Store a ready-made report over a folder of input tables."
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report_parser.add_argument("--data-dir", required=True, metavar="PATH")
    _add_options(report_parser, ["rules", "period", "file_format", *OPTIONS])
    return parser


def _add_options(parser: argparse.ArgumentParser, param_names: Collection[str]) -> None:
    def add_option(name: str, default: Any, **kwargs: Any) -> None:
        parser.add_argument(
            _to_cli_flag(name), default=default, help="default: %(default)s", **kwargs
        )

    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the folder of the job's tables"
    )
    parser.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="point views in this database at replaced tables",
    )
    if "rules" in param_names:
        for field in fields(CustomerRules):
            default = getattr(DEFAULT_RULES, field.name)
            add_option(
                field.name,
                default,
                **(
                    {"nargs": "+"}
                    if isinstance(default, tuple)
                    else {"type": type(default)}
                ),
            )
    if "period" in param_names:
        add_option("start", DEFAULT_PERIOD.start, type=date.fromisoformat)
    if "period" in param_names or "as_of" in param_names:
        add_option("as_of", DEFAULT_PERIOD.as_of, type=date.fromisoformat)
    if "file_format" in param_names:
        add_option("output_format", "parquet", choices=["parquet", "csv"])
    if "strict" in param_names:
        parser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable date"
        )
    for name, kwargs in OPTIONS.items():
        if name in param_names:
            parser.add_argument(_to_cli_flag(name), **kwargs)


def _run_job(job: Job, store: TableStore, args: argparse.Namespace) -> None:
    streams = [
        read_parquet_stream(
            store.spark, getattr(args, table), table, args.files_per_batch
        )
        for table in job.streams
    ]
    inputs = [_read_input_table(store.spark, table, args) for table in job.inputs]
    writer = job.run(store, *streams, *inputs, **_resolve_settings(job.run, args))
    if writer and args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    elif writer:
        process_available_data(writer)


def _read_input_table(
    spark: SparkSession, table: str, args: argparse.Namespace
) -> DataFrame:
    if table in TEXT_READERS:
        return TEXT_READERS[table][0](
            spark, getattr(args, table), getattr(args, f"{table}_format")
        )
    return scan_parquet(spark, getattr(args, table), schemas.TABLE_SCHEMAS[table])


def _resolve_settings(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for a job or report by matching CLI settings to its parameter names."""

    def build_rules() -> CustomerRules:
        values = {
            field.name: getattr(args, field.name) for field in fields(CustomerRules)
        }
        return CustomerRules(**values | {"target_groups": tuple(args.target_groups)})

    resolvers = {
        "rules": build_rules,
        "period": lambda: ReportingPeriod(args.start, args.as_of),
        "as_of": lambda: args.as_of,
        "file_format": lambda: args.output_format,
        "strict": lambda: args.strict,
    }
    params = inspect.signature(func).parameters
    return {
        name: resolvers[name]() for name in params if name in resolvers
    } | _get_provided_options(args)


def _get_provided_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: getattr(args, name)
        for name in OPTIONS
        if getattr(args, name, None) is not None
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
