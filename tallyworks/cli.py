"""Command-line interface with one subcommand per job, plus ``query`` to run reports over the staged tables."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyworks.desk import queries as desk_queries
from tallyworks.desk.job import DateFormats, repair_desk_dates, run_desk_job
from tallyworks.desk.loading import LOGINS, PERFORMANCE
from tallyworks.monitoring import profiles
from tallyworks.monitoring import queries as monitoring_queries
from tallyworks.orders import consumers, cutoff, live, upgrades
from tallyworks.orders import queries as order_queries
from tallyworks.orders.flow import run_order_flow
from tallyworks.orders.publisher import publish
from tallyworks.playlists import etl, warehouse
from tallyworks.playlists import queries as playlist_queries
from tallyworks.playlists.current_songs import CurrentSongsTable
from tallyworks.playlists.documents import LINK_FIELD
from tallyworks.sales import loading
from tallyworks.sales import queries as sales_queries
from tallyworks.sales.corrections import SalesHistory
from tallyworks.sales.restatements import MonthlySales
from tallyworks.session import build_session
from tallyworks.sources.tables import SCHEMAS
from tallyworks.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyworks.views import register_views

CONSUMERS = {
    "print": consumers.consume_to_console,
    "table": consumers.consume_to_table,
    "csv": consumers.consume_to_csv,
    "quarantine": consumers.quarantine_rejects,
    "store-and-replay": upgrades.consume_and_replay,
    "tally": consumers.tally_partitions,
    "drop-redeliveries": live.drop_redeliveries,
    "hourly-revenue": live.hourly_revenue,
    "final-hourly-revenue": lambda group: cutoff.final_hourly_revenue(group).hours,
    "trending-dishes": live.trending_dishes,
    "dish-totals": live.dish_totals,
    "assemble-orders": live.assemble_orders,
}

Counts = Mapping[str, int]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            sales_queries,
            desk_queries,
            order_queries,
            playlist_queries,
            monitoring_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:32}{query.__doc__}\n"
                for name, query in discover_queries().items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.run(spark, args)
    if getattr(args, "sql", None):
        result = spark.sql(args.sql)
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over the staged tables."""
    return discover_queries()[args.name](spark, args.tables)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the staged tables and their typed views."""
    register_views(spark, args.tables)
    return spark.sql(args.statement)


def _sales_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load newly landed sales files into ORC and run the standard reports."""
    return loading.run_sales_job(spark, args.landing, args.output, args.database)


def _sales_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge newly landed sales files into the stored history."""
    history = SalesHistory(spark, args.history)
    if args.start_from:
        history.start_from(
            spark.read.schema(SCHEMAS["sales_orders"]).parquet(args.start_from)
        )
    history.merge_new_files(args.landing)
    return history.read()


def _sales_superseded(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    """List the subfolders of a sales history that are no longer read and may be expired."""
    return SalesHistory(spark, args.history).superseded()


def _sales_restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply newly landed sales files to the monthly totals and return the restatement log."""
    monthly_sales = MonthlySales(spark, args.folder)
    if args.start_from:
        monthly_sales.start_from(
            spark.read.schema(SCHEMAS["sales_orders"]).parquet(args.start_from)
        )
    monthly_sales.apply_new_files(args.landing)
    return monthly_sales.log()


def _desk_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the staged support desk exports, refresh the outputs and return the scorecard."""
    read_options = _get_date_formats(args), not args.single_line
    return run_desk_job(
        spark, args.staged, args.output, args.table, args.database, *read_options
    )


def _desk_repair(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, Counts]:
    """Backfill dates that the desk job failed to parse, using additional date formats."""
    return repair_desk_dates(spark, args.output, _get_date_formats(args), args.database)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the desk and sales tables into one database and profile their columns."""
    tables = profiles.load_catalog_tables(
        spark, args.staged, args.landing, args.output, args.into
    )
    return profiles.profile_tables(spark, args.into, tables)


def _publish_orders(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Publish new restaurant export files to the topic."""
    registry = _read_schema_registry(spark, args)
    return publish(
        spark,
        args.export,
        _build_topic(args),
        registry,
        args.folder,
        args.every,
        not args.single_line,
    )


def _consume_orders(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | Counts:
    """Run one consumer of the order topic."""
    group = consumers.ConsumerGroup(
        spark,
        _build_topic(args),
        _read_schema_registry(spark, args),
        args.folder,
        args.every,
    )
    result = CONSUMERS[args.consumer](group)
    if isinstance(result, DataFrame | Mapping):
        return result
    return {
        "records": result.records if isinstance(result, consumers.Consumed) else result
    }


def _order_flow(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Publish the export and consume the topic to CSV."""
    registry = _read_schema_registry(spark, args)
    return run_order_flow(
        spark,
        args.export,
        _build_topic(args),
        registry,
        args.output,
        not args.single_line,
    )[1]


def _playlists_daily(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Transform and archive all landed playlist files under one run date."""
    return {
        "archived": etl.run_daily(spark, args.base, args.run_date, args.link_member)
    }


def _playlists_on_arrival(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Transform and archive playlist files as they land, each under its landing date."""
    return {
        "archived": etl.run_on_arrival(
            spark, args.base, every=args.every, link_member=args.link_member
        )
    }


def _playlists_warehouse(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Append new transformed files to the album, song and artist tables."""
    return warehouse.load_warehouse(spark, args.base, args.warehouse, args.database)


def _song_mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform and load new playlist files into the warehouse, then join songs, albums and artists."""
    return warehouse.refresh_song_mart(
        spark, args.base, args.into, link_member=args.link_member
    )


def _current_songs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new playlist files into the table of current songs."""
    table = CurrentSongsTable(spark, args.folder)
    table.follow(args.files, args.every)
    return table.read()


def _get_date_formats(args: argparse.Namespace) -> DateFormats:
    return {LOGINS.name: args.login_dates, PERFORMANCE.name: args.report_dates}


def _build_topic(args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(args.topic, json.loads(args.kafka.read_text()))
        if args.kafka
        else FolderTopic(args.topic)
    )


def _read_schema_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["schema_registry"]).parquet(args.registry)


_ARGUMENTS = {
    "name": {
        "metavar": "NAME",
        "choices": discover_queries(),
        "help": "one of the names that 'list' prints",
    },
    "statement": {
        "help": "may also use the views logins, performance, order_lines, albums, songs, artist_credits"
    },
    "consumer": {"choices": CONSUMERS},
    "--tables": {"required": True, "help": "folder of the staged tables"},
    "--landing": {"required": True, "help": "folder in which sales CSV files land"},
    "--staged": {
        "required": True,
        "help": "folder with the CSV folders agent_logins and agent_performance",
    },
    "--export": {"required": True, "help": "folder of the restaurant's CSV files"},
    "--base": {"required": True, "help": "folder that holds raw/to_process"},
    "--files": {
        "required": True,
        "help": "folder of playlist files, such as raw/processed",
    },
    "--output": {"required": True, "help": "folder for the job's tables and progress"},
    "--folder": {
        "required": True,
        "help": "folder for this job's own progress and output",
    },
    "--history": {"required": True, "help": "folder of the sales history"},
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--topic": {
        "required": True,
        "help": "folder of the topic, or its name with --kafka",
    },
    "--registry": {"required": True, "help": "Parquet table of the registered schemas"},
    "--kafka": {
        "type": Path,
        "help": "JSON file with the options for Spark's Kafka connector",
    },
    "--start-from": {
        "help": "Parquet table of order lines that a new history starts with"
    },
    "--into": {
        "required": True,
        "metavar": "DATABASE",
        "help": "database that gets the job's tables",
    },
    "--database": {"help": "database in which SQL can query the job's tables by name"},
    "--sql": {
        "help": "a statement to run after the job, such as one over its named tables"
    },
    "--login-dates": {
        "nargs": "+",
        "metavar": "FORMAT",
        "help": "formats to try in order; d-MMM-yy by default",
    },
    "--report-dates": {
        "nargs": "+",
        "metavar": "FORMAT",
        "help": "formats to try in order; M/d/yyyy by default",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no value holds a line break, so large files can be split",
    },
    "--link-member": {
        "default": LINK_FIELD,
        "help": "member of external_urls that holds the link",
    },
    "--table": {"help": "catalog name for the partitioned logins"},
    "--run-date": {
        "type": datetime.date.fromisoformat,
        "help": "yyyy-mm-dd; today by default",
    },
    "--every": {"help": "keep running and poll at this interval, such as '30 seconds'"},
    "--save": {
        "help": "write the resulting table to this new Parquet folder instead of showing its start"
    },
}

_COMMANDS = {
    "query": (_query, "name --tables --save"),
    "sql": (_sql, "statement --tables --save"),
    "sales-job": (_sales_job, "--landing --output --database --sql --save"),
    "sales-merge": (_sales_merge, "--landing --history --start-from --save"),
    "sales-superseded": (_sales_superseded, "--history"),
    "sales-restate": (_sales_restate, "--landing --folder --start-from --save"),
    "desk-job": (
        _desk_job,
        "--staged --output --table --database --login-dates --report-dates --single-line --sql --save",
    ),
    "desk-repair": (_desk_repair, "--output --login-dates --report-dates --database"),
    "load-tables": (_load_tables, "--staged --landing --output --into --sql --save"),
    "publish-orders": (
        _publish_orders,
        "--export --topic --registry --folder --kafka --every --single-line",
    ),
    "consume-orders": (
        _consume_orders,
        "consumer --topic --registry --folder --kafka --every --save",
    ),
    "order-flow": (
        _order_flow,
        "--export --topic --registry --output --kafka --single-line",
    ),
    "playlists-daily": (_playlists_daily, "--base --run-date --link-member"),
    "playlists-on-arrival": (_playlists_on_arrival, "--base --every --link-member"),
    "playlists-warehouse": (
        _playlists_warehouse,
        "--base --warehouse --database --sql --save",
    ),
    "song-mart": (_song_mart, "--base --into --link-member --sql --save"),
    "current-songs": (_current_songs, "--files --folder --every --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
