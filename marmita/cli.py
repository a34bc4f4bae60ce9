"""Command-line interface with one subcommand per job, for ``python -m marmita`` or ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from marmita.domain.contracts import RELATIONAL_TABLES
from marmita.domain.schemas import RAW_TABLES
from marmita.lake import Lake
from marmita.plans import elt, erasure, polling, seeding
from marmita.queries import (
    deliveries,
    documents,
    feeds,
    generation,
    loading,
    models,
    orders,
    quality,
    shaping,
    silver,
    streams,
)
from marmita.session import build_session
from marmita.sources.filed_batches import ROWS_PER_FILE
from marmita.sources.http import Client
from marmita.sources.landing import stream_landed
from marmita.sources.relational import Database
from marmita.sources.snapshots import replace_snapshot
from marmita.sources.stores import Store
from marmita.sources.tables import read_table
from marmita.streaming.ingest import ingest_to_bronze
from marmita.streaming.statuses import get_event_table

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "MARMITA_JDBC_USER",
    "password": "MARMITA_JDBC_PASSWORD",
}

_CATALOG_SETTING = "spark.sql.catalogImplementation"
_QUERY_MODULES = (
    loading,
    shaping,
    quality,
    documents,
    feeds,
    silver,
    orders,
    deliveries,
    streams,
    generation,
    models,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in :mod:`marmita.queries`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marmita").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.job(build_session(f"marmita {args.command}"), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of raw tables, and show or save the result."""
    query = available_queries()[args.query]
    params = inspect.signature(query).parameters
    if (
        "lake" in params
        and args.lake is None
        and spark.conf.get(_CATALOG_SETTING) != "in-memory"
    ):
        raise SystemExit(
            "This catalog outlives the run, but scratch files do not; pass --lake"
        )
    result = query(
        spark,
        args.data,
        **{
            name: getattr(args, name) for name in ("lake", "run_name") if name in params
        },
    )
    if args.output:
        replace_snapshot(result, args.output)
    else:
        result.show()


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed the landing zone, a database or document collections with a batch of test data."""
    database = _create_database(spark, args) if args.jdbc_url else None
    id_ranges = {
        table: tuple(map(int, bounds.split(":"))) for table, bounds in args.ids
    }
    seeding.seed_target(
        spark,
        args.mode,
        args.lake,
        args.rows,
        args.seed,
        args.time,
        args.runs,
        database,
        id_ranges,
    )


def _elt_relational(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the relational tables to bronze and load them into the warehouse."""
    elt.elt_relational(_create_database(spark, args), args.lake)


def _elt_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the document collections to bronze and load them into the warehouse."""
    exports = {name: args.lake.collection(name) for name in args.collections}
    elt.elt_documents(spark, exports, args.lake, args.allow_empty)


def _reload_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview a relational table, then reload its warehouse table from bronze."""
    elt.reload_warehouse(
        _create_database(spark, args).read(RELATIONAL_TABLES[args.table]),
        args.lake,
        args.table,
    )


def _rewrite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform a bronze dataset and write the result to silver or in place."""
    destination = None if args.in_place else args.lake.silver(args.table)
    elt.rewrite_dataset(
        spark, args.lake.bronze(args.table), args.transform, destination, args.in_place
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new batches from a landing directory to a bronze dataset."""
    stream_df = stream_landed(
        spark, args.lake.landing(args.system, args.entity), args.schema
    )
    ingest_to_bronze(
        stream_df, args.lake, f"{args.system}_{args.entity}", args.every
    ).awaitTermination()


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll a live feed once and append the responses to the response log."""
    if args.feed == "quote":
        requests = polling.build_quote_requests(spark, args.url, args.assets)
    else:
        requests = polling.build_roster_request(spark, args.url)
    polling.poll_feeds(requests, Client(), args.lake, args.data, args.time)


def _poll_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the price of each watchlist asset and append the responses to the price log."""
    watchlist = read_table(spark, args.data, "asset_watchlist")
    polling.poll_prices(
        watchlist, args.days, args.url, dict(args.parameters), Client(), args.lake
    )


def _load_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table between two stores outside the catalog, each specified by a format and options."""
    source = Store(args.source, dict(args.source_options))
    target = Store(args.target, dict(args.target_options))
    elt.load_store(spark, source, target, args.append)


def _compact_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small batches written by the status stream into a few files per day."""
    get_event_table(spark, args.lake).compact(args.rows_per_file)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase data subjects from the bronze tables and print the paths of older copies to purge manually."""
    for path in erasure.erase_persons(
        spark.read.text(args.cpfs).toDF("cpf"), args.lake
    ).to_purge:
        print(path)


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return Database(spark, args.jdbc_url, credentials)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marmita", description="Jobs of a food-delivery data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    time_option = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "default: now, in UTC",
    }
    key_value_option = {
        "type": lambda pair: pair.split("=", 1),
        "nargs": "+",
        "default": [],
    }

    def add_command(
        name: str, job: Callable, needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake", type=Lake, required=needs_lake, help="the lake's root folder"
        )
        return subparser

    run = add_command("run", _run, needs_lake=False)
    run.add_argument("query", choices=available_queries(), metavar="query")
    run.add_argument("--data", required=True, help="the folder of raw tables")
    run.add_argument("--output", help="store the result here as Parquet")
    run.add_argument(
        "--run-name",
        help="a query that appends to a log does so only once under this name",
    )

    seed = add_command("seed", _seed)
    seed.add_argument("mode", choices=seeding.MODES)
    seed.add_argument("--rows", type=int, required=True, help="rows per table")
    seed.add_argument("--seed", type=int, required=True)
    seed.add_argument("--time", **time_option)
    seed.add_argument(
        "--runs", type=int, default=1, help="batches to append in the documents mode"
    )
    seed.add_argument("--jdbc-url", help="the database of the relational mode")
    seed.add_argument(
        "--ids",
        **key_value_option,
        metavar="TABLE=LOW:HIGH",
        help="the ranges that ids are drawn from",
    )

    add_command("elt-relational", _elt_relational).add_argument(
        "--jdbc-url", required=True
    )

    elt_documents = add_command("elt-documents", _elt_documents)
    elt_documents.add_argument(
        "--collections", nargs="+", default=list(elt.DOCUMENT_FIELDS)
    )
    elt_documents.add_argument(
        "--allow-empty",
        action="store_true",
        help="let an empty export replace a snapshot",
    )

    reload_warehouse = add_command("reload-warehouse", _reload_warehouse)
    reload_warehouse.add_argument("table", choices=RELATIONAL_TABLES)
    reload_warehouse.add_argument("--jdbc-url", required=True)

    rewrite = add_command("rewrite", _rewrite)
    rewrite.add_argument("table")
    rewrite.add_argument(
        "--transform",
        type=resolve_name,
        required=True,
        help="module:function, table to table",
    )
    rewrite.add_argument("--in-place", action="store_true")

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("system")
    ingest.add_argument("entity")
    ingest.add_argument(
        "--schema", type=_schema, required=True, help="a raw table's name, or Spark DDL"
    )
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    poll = add_command("poll", _poll)
    poll.add_argument("feed", choices=("quote", "roster"))
    poll.add_argument(
        "url", help="for quotes, a template with one {placeholder} for the asset"
    )
    poll.add_argument("--assets", nargs="+", default=["bitcoin"])
    poll.add_argument("--data", required=True, help="the folder of raw tables")
    poll.add_argument("--time", **time_option)

    poll_prices = add_command("poll-prices", _poll_prices)
    poll_prices.add_argument("url", help="the service's base URL")
    poll_prices.add_argument(
        "--parameters",
        **key_value_option,
        metavar="NAME=VALUE",
        help="values may name {asset}",
    )
    poll_prices.add_argument(
        "--days", nargs="+", type=date.fromisoformat, default=[datetime.now(UTC).date()]
    )
    poll_prices.add_argument("--data", required=True, help="the folder of raw tables")

    load_store = add_command("load-store", _load_store, needs_lake=False)
    for side in ("source", "target"):
        load_store.add_argument(f"--{side}", required=True, metavar="FORMAT")
        load_store.add_argument(
            f"--{side}-options", **key_value_option, metavar="NAME=VALUE"
        )
    load_store.add_argument(
        "--append", action="store_true", help="keep the rows that the target has"
    )

    add_command("compact-events", _compact_events).add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )
    add_command("erase", _erase).add_argument(
        "cpfs", help="a text file with one CPF on each line"
    )
    return parser


def _schema(name_or_ddl: str) -> str:
    return RAW_TABLES.get(name_or_ddl, name_or_ddl)
