"""Run the warehouse from the command line: fill staging, load, verify, apply deliveries, stream and report."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import open_catalog
from starmart.jobs import JOBS, Job
from starmart.maintenance.calendar import update_holidays
from starmart.maintenance.customers import merge_customers
from starmart.maintenance.dimensions import refresh_dimensions
from starmart.maintenance.invoices import merge_sales, restate_prices
from starmart.maintenance.sales_fact import replay_sales, upsert_invoices
from starmart.maintenance.sales_lines import (
    get_priced_lines_covering_year,
    refresh_year,
)
from starmart.maintenance.stock import append_days, merge_late_movements
from starmart.plans.purchases import LAST_TRADING_DAY
from starmart.plans.sales_lines import get_staged_lines
from starmart.session import build_session, prepare_session
from starmart.sources import files, systems
from starmart.sources.databases import (
    CURRENT_SALES_TABLES,
    HISTORY_SALES_TABLES,
    SALES_SYSTEM_COLUMNS,
    Database,
    extract_tables,
)
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.staging import profile_columns, read_staging, profile_tables
from starmart.sources.store import Store
from starmart.streaming import headers, history, products
from starmart.streaming.endpoints import Target, read_file_stream
from starmart.warehouse.dimensions import RETAIL, WHOLESALE
from starmart.warehouse.full_load import load_from_sources
from starmart.warehouse.integrity import get_failed_checks, load_checks
from starmart.warehouse.jobs import load_warehouse, reconcile_warehouse
from starmart.warehouse.loading import LoadSettings

PASSWORD_ENV_VAR = "STARMART_DB_PASSWORD"

_SALES_SYSTEMS = {"current": CURRENT_SALES_TABLES, "history": HISTORY_SALES_TABLES}

_SOURCE_KINDS = {
    "database": Database,
    "export": systems.TableExport,
    "xml": systems.XmlFiles,
    "text": systems.TextFiles,
    "sheet": systems.SheetExport,
}

# Each streaming job with the tables that it reads as streams, and those that it reads from staging.
_STREAMS = {
    "priced-history": (history.price_arriving_lines, ["billing_history"], ["prices"]),
    "invoice-totals": (
        history.keep_invoice_totals,
        ["billing_history"],
        ["prices", "discounts"],
    ),
    "invoice-assembly": (headers.assemble_invoices, ["billing", "billing_detail"], []),
    "distinct-headers": (headers.drop_resent_headers, ["billing"], []),
    "daily-headers": (headers.count_daily_headers, ["billing"], []),
    "stock-balances": (products.keep_stock_balances, ["stock"], []),
    "price-list": (products.keep_price_list, ["prices"], []),
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a staging table with the records of XML files, delimited files or sheet exports."""
    if args.format == "xml":
        records = files.read_customer_xml(spark, args.path, args.row_tag)
    elif args.format == "sheet":
        records = files.read_sheet_export(spark, args.path, args.table, args.encoding)
    else:
        records = files.read_delimited(
            spark, args.path, args.table, args.delimiter, args.multiline, args.encoding
        )
    return profile_tables(
        files.stage_records(Store(spark, args.staging), {args.table: records})
    )


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the staging tables of a sales system with the contents of its database."""
    password = os.environ.get(PASSWORD_ENV_VAR)
    column_names = {} if args.staging_names else SALES_SYSTEM_COLUMNS
    database = Database(
        args.url,
        args.user,
        password,
        column_names=column_names,
        connections=args.connections,
    )
    return profile_columns(
        extract_tables(
            Store(spark, args.staging), database, _SALES_SYSTEMS[args.system]
        )
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the whole star schema from staging."""
    return load_warehouse(spark, args.staging, args.warehouse, args.load_id, args.as_of)


def load_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the sources that a JSON file describes, then load and verify the star schema."""
    sources = {}
    for table, options in json.loads(
        Path(args.sources).read_text(encoding="utf-8")
    ).items():
        kind = _SOURCE_KINDS[options.pop("kind")]
        login = (
            {"password": os.environ.get(PASSWORD_ENV_VAR)} if kind is Database else {}
        )
        sources[table] = kind(**options, **login)
    return load_from_sources(
        spark,
        sources,
        args.staging,
        args.warehouse,
        args.load_id,
        LoadSettings(as_of=args.as_of),
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the stored dimensions up to date from the staged master tables, keeping every key."""
    masters = read_staging(spark, args.staging)
    return refresh_dimensions(
        Store(spark, args.warehouse), masters, LoadSettings(as_of=args.as_of)
    )


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored fact rows that are missing, surplus or out of date against staging."""
    return reconcile_warehouse(spark, args.staging, args.warehouse)


def verify(spark: SparkSession, args: Namespace) -> None:
    """Check a stored warehouse, and exit with an error if it is damaged."""
    observed = dict(load_checks(Store(spark, args.warehouse).snapshot()).collect())
    for name, count in observed.items():
        print(f"{name:<25}{count:>15}")
    if failed := get_failed_checks(observed):
        raise SystemExit(f"Failed checks: {', '.join(failed)}")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the tables at a location, and in staging also over the two views."""
    open_catalog(spark, args.store, *args.also, for_query=args.query)
    return spark.sql(args.query)


def add_holidays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark the staged holidays in the stored calendar."""
    return update_holidays(
        Store(spark, args.warehouse), read_staging(spark, args.staging)["holidays"]
    )


def add_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one staged customer file into the stored dimension."""
    staging = read_staging(spark, args.staging)
    customers = staging[f"customers_{args.type.lower()}"]
    return merge_customers(
        Store(spark, args.warehouse),
        customers,
        args.type,
        staging["regions"],
        args.delivery,
    )


def add_invoices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staged invoices, new or corrected, into the stored sales fact."""
    return upsert_invoices(
        Store(spark, args.warehouse), read_staging(spark, args.staging)
    )


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move quarantined sales that now pass into the fact."""
    return replay_sales(Store(spark, args.warehouse))


def add_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the staged sales rows into an invoice ledger."""
    staging = read_staging(spark, args.staging)
    lines = get_staged_lines(staging).rows()
    return merge_sales(
        Store(spark, args.store),
        lines,
        staging["prices"],
        staging["discounts"],
        args.delivery,
    )


def add_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate an invoice ledger for back-dated prices, which are staged apart from the known ones."""
    staging = read_staging(spark, args.staging)
    late = read_staging(spark, args.late_staging)["prices"]
    return restate_prices(
        Store(spark, args.store),
        staging["prices"],
        late,
        staging["discounts"],
        args.delivery,
    )


def add_stock(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the staged movements to stored daily stock."""
    apply = merge_late_movements if args.late else append_days
    return apply(
        Store(spark, args.store),
        read_staging(spark, args.staging)["stock"],
        args.delivery,
    )


def reload_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace one year of stored priced lines from staging."""
    lines = get_priced_lines_covering_year(read_staging(spark, args.staging), args.year)
    return refresh_year(Store(spark, args.store), lines, args.year)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a stored table into few files."""
    with Store(spark, args.store).change() as change:
        change.compact(args.table)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the Parquet files that arrive in <inbox>/<table>."""
    job, streamed, static = _STREAMS[args.job]
    if static and not args.staging:
        raise SystemExit(f"{args.job} needs --staging for {' and '.join(static)}")
    inputs = [
        read_file_stream(spark, f"{args.inbox}/{table}", table) for table in streamed
    ]
    inputs += [read_staging(spark, args.staging)[table] for table in static]
    job(*inputs, Target(args.target, args.interval)).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a staging location; `starmart jobs` lists them."""
    job = JOBS[args.job]
    return job(spark, args.staging, **parse_job_options(job, args.options))


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Turn ``name=value`` words into keyword arguments of the types that the job declares."""
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in _get_option_names(job):
            raise SystemExit(
                f"{job.__name__} has no option {name}; it has {_get_option_names(job)}"
            )
        declared = get_type_hints(job)[name]
        kind = next(iter(get_args(declared)), declared)
        options[name] = (
            kind.fromisoformat(text) if kind in (date, datetime) else kind(text)
        )
    return options


def _get_option_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that `run` accepts.")

    def add(
        command: Command, *positionals: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        for positional in positionals:
            added.add_argument(positional, choices=choices.get(positional))
        if command not in (verify, compact, stream):
            added.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
        return added

    options = add(
        ingest,
        "format",
        "table",
        "path",
        "staging",
        format=["xml", "text", "sheet"],
        table=STAGING_SCHEMAS,
    )
    options.add_argument("--delimiter", default="|")
    options.add_argument("--encoding", default="UTF-8")
    options.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted values",
    )
    options.add_argument("--row-tag", default=files.CUSTOMER_ROW_TAG)

    options = add(extract, "system", "url", "staging", system=_SALES_SYSTEMS)
    options.add_argument(
        "--user", help=f"the password is taken from {PASSWORD_ENV_VAR}"
    )
    options.add_argument("--connections", type=int, default=Database.connections)
    options.add_argument(
        "--staging-names",
        action="store_true",
        help="the source's columns are named as in staging",
    )

    loads = [
        add(load, "staging", "warehouse"),
        add(load_sources, "sources", "staging", "warehouse"),
    ]
    for options in loads:
        options.add_argument("--load-id", help="repeat it to carry on after a stop")
    for options in (*loads, add(refresh, "staging", "warehouse")):
        options.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=LAST_TRADING_DAY,
            help="the day for ages",
        )

    add(verify, "warehouse")
    add(reconcile, "staging", "warehouse")
    add(sql, "store", "query").add_argument(
        "--also", action="append", default=[], help="a further location"
    )
    add(run, "job", "staging", job=JOBS).add_argument(
        "options", nargs="*", metavar="name=value"
    )
    add(add_holidays, "staging", "warehouse")
    add(
        add_customers,
        "type",
        "staging",
        "warehouse",
        "delivery",
        type=[RETAIL, WHOLESALE],
    )
    add(add_invoices, "staging", "warehouse")
    add(replay, "warehouse")
    add(compact, "store", "table")
    add(add_sales, "staging", "store", "delivery")
    add(add_prices, "staging", "late_staging", "store", "delivery")
    add(reload_year, "staging", "store").add_argument("year", type=int)

    options = add(add_stock, "staging", "store")
    options.add_argument("delivery", type=int)
    options.add_argument(
        "--late", action="store_true", help="the movements may precede stored days"
    )

    options = add(stream, "job", "inbox", "target", job=_STREAMS)
    options.add_argument("--staging", help="where prices and discounts are")
    options.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.name == "jobs":
        for name, job in JOBS.items():
            print(name, *(f"[{option}=]" for option in _get_option_names(job)))
            print(f"    {_get_doc_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = args.command(
        prepare_session(SparkSession.getActiveSession() or build_session()), args
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
