"""Firewall-log analytics on Spark. Every path may be on any file system that Spark can reach."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from portcullis import schemas
from portcullis.catalog import discover_queries
from portcullis.operators.parsing import parse_packets
from portcullis.plans import history_upkeep, load, lookup_runs, lookup_upkeep, tallies
from portcullis.plans.analyze import analyze_exports
from portcullis.plans.database_load import load_packets
from portcullis.plans.withdraw import withdraw_file
from portcullis.session import get_session
from portcullis.sources.database import Database
from portcullis.sources.exports import read_exports, stream_exports
from portcullis.sources.tables import Tables
from portcullis.sources.warehouse import Warehouse
from portcullis.streaming.ingest import ExportIngestJob


def _read_country_codes(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.COUNTRY_CODES).parquet(args.country_codes)


def _build_resolver(spark: SparkSession, args: Namespace) -> lookup_upkeep.Resolver:
    if args.responses:
        responses = spark.read.schema(schemas.REGISTRY_RESPONSES).parquet(
            args.responses
        )
        return lookup_upkeep.make_registry_resolver(
            responses, _read_country_codes(spark, args)
        )
    allocations = spark.read.schema(schemas.ALLOCATIONS).parquet(args.allocations)
    return lookup_upkeep.make_allocation_resolver(
        allocations, _read_country_codes(spark, args)
    )


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.jdbc_url, properties, args.connections)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Load exports, resolve their senders and publish the ten reports."""
    analyze_exports(
        spark, args.exports, args.store, args.reports, _build_resolver(spark, args)
    )
    for figures in sorted(load.read_latest_run(Warehouse(spark, args.store)).collect()):
        print(json.dumps(figures.asDict()))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the export files that have landed in a folder since the last run."""
    job = ExportIngestJob(
        Warehouse(spark, args.store), lambda rows: _build_resolver(spark, args)(rows)
    )
    job.start(stream_exports(spark, args.exports), args.every).awaitTermination()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Load exports that overlap each other or the history, storing no packet twice."""
    warehouse = Warehouse(spark, args.store)
    packets = parse_packets(read_exports(spark, args.exports))
    former_rows = warehouse.former_rows.read()
    offered = history_upkeep.merge_overlapping_exports(
        warehouse.history, packets, former_rows
    )
    lookup_runs.refresh(warehouse, lookup_upkeep.no_answers, offered)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take a wrongly loaded export file out again, so that a corrected one can be loaded."""
    withdrawn = withdraw_file(Warehouse(spark, args.store), args.file_name, args.since)
    print(json.dumps({"withdrawn": withdrawn.count()}))


def due(spark: SparkSession, args: Namespace) -> None:
    """List the addresses to ask the registry about: new ones, and those that failed in passing."""
    _output_result(
        lookup_runs.get_due_addresses(Warehouse(spark, args.store)).drop("reason"), args
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Resolve the due addresses, and name the stored codes that have a name by now."""
    warehouse = Warehouse(spark, args.store)
    lookup_runs.refresh(warehouse, _build_resolver(spark, args))
    lookup_upkeep.remap_codes(warehouse.lookup, _read_country_codes(spark, args))


def lookups(spark: SparkSession, args: Namespace) -> None:
    """List how every lookup of every run ended."""
    _output_result(lookup_runs.read_lookup_log(Warehouse(spark, args.store)), args)


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from the activity and source_lookup tables of a folder."""
    tables = Tables(spark, args.tables)
    load.import_state(
        Warehouse(spark, args.store), tables.activity, tables.source_lookup
    )


def import_database(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from the SQL database of a single-machine installation."""
    database = _build_database(spark, args)
    warehouse = Warehouse(spark, args.store)
    load.import_state(
        warehouse, database.read_legacy_activity(), database.read_legacy_lookup()
    )


def export_database(spark: SparkSession, args: Namespace) -> None:
    """Insert the warehouse's packets and senders that a SQL database does not have yet."""
    warehouse = Warehouse(spark, args.store)
    _build_database(spark, args).insert_new(
        warehouse.history.read(), warehouse.lookup.read()
    )


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Append the packets and unseen senders of exports to a SQL database, without a warehouse."""
    loaded = load_packets(
        _build_database(spark, args), parse_packets(read_exports(spark, args.exports))
    )
    print(json.dumps({"packets": len(loaded.ids), "pending": loaded.pending}))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rid imported packets of stray spaces and of ports that are really the year."""
    table = Warehouse(spark, args.store).history
    history_upkeep.write_repaired(table, table.read())


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove the packets that were stored more than once."""
    history_upkeep.deduplicate(Warehouse(spark, args.store))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Fold old packets into daily counts."""
    history_upkeep.expire(Warehouse(spark, args.store), args.keep_days, date.today())


def start_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the history's ports, hostnames and policies into a table of running totals."""
    warehouse = Warehouse(spark, args.store)
    history_upkeep.start_counts(warehouse.item_counts, warehouse.history.read())


def update_counts(spark: SparkSession, args: Namespace) -> None:
    """Add whole periods that came after start-counts to the running totals."""
    packets = parse_packets(read_exports(spark, args.exports))
    history_upkeep.merge_counts(Warehouse(spark, args.store).item_counts, packets)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite each table as one version, which speeds up reading after many small loads."""
    for table in Warehouse(spark, args.store).tables():
        table.compact()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's folders that new readers no longer need."""
    warehouse = Warehouse(spark, args.store)
    # The running counts follow a rewrite by comparing it with the folders that it replaced.
    tallies.catch_up(warehouse)
    for table in warehouse.tables():
        for folder in table.superseded_folders():
            print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and write its result or show the first rows."""
    _output_result(discover_queries()[args.name](spark, args.tables), args)


def _build_option_parser(
    flag: str, description: str, required: bool = True, **settings
) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, help=description, required=required, **settings)
    return parser


def _add_query_arguments(command: ArgumentParser) -> None:
    summaries = {
        name: run.__doc__.splitlines()[0]
        for name, run in sorted(discover_queries().items())
    }
    command.add_argument(
        "name", choices=summaries, metavar="NAME", help="one of the queries below"
    )
    command.epilog = "\n".join(
        f"{name:30}{summary}" for name, summary in summaries.items()
    )
    command.formatter_class = RawDescriptionHelpFormatter


def build_parser() -> ArgumentParser:
    """The parser of all commands. It sets ``run`` to the chosen command's function."""
    parser = ArgumentParser(prog="portcullis", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=options)
        command.add_argument(
            "--conf", action="append", default=[], help="a Spark KEY=VALUE"
        )
        command.set_defaults(run=run)
        return command

    store = _build_option_parser("--store", "the warehouse's folder")
    exports = _build_option_parser(
        "--exports", "an export file, or a folder or pattern of them"
    )
    tables = _build_option_parser(
        "--tables", "a folder of input tables, each NAME.parquet"
    )
    answers = _build_option_parser(
        "--country-codes", "Parquet table of country codes and names"
    )
    origin = answers.add_mutually_exclusive_group(required=True)
    origin.add_argument("--responses", help="Parquet table of registry responses")
    origin.add_argument(
        "--allocations", help="Parquet table of allocated address blocks"
    )
    database = _build_option_parser("--jdbc-url", "the database's JDBC URL")
    database.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user and password"
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    out = _build_option_parser(
        "--out", "a new folder for all rows; without it the first are shown", False
    )
    every = _build_option_parser(
        "--every", "keep running and look this often, such as '1 minute'", False
    )
    keep = _build_option_parser(
        "--keep-days",
        "days to keep in detail",
        False,
        type=int,
        default=history_upkeep.DETAIL_RETENTION_DAYS,
    )
    file_name = _build_option_parser(
        "--file-name", "the name of the export file, without its folder"
    )
    file_name.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="spare older files of that name",
    )

    add(
        analyze,
        exports,
        store,
        answers,
        _build_option_parser("--reports", "the folder to publish to"),
    )
    add(ingest, exports, store, answers, every)
    add(merge, exports, store)
    add(withdraw, file_name, store)
    add(due, store, out)
    add(refresh, store, answers)
    add(lookups, store, out)
    add(import_tables, tables, store)
    add(import_database, database, store)
    add(export_database, database, store)
    add(load_database, database, exports)
    add(repair, store)
    add(deduplicate, store)
    add(expire, store, keep)
    add(start_counts, store)
    add(update_counts, exports, store)
    add(compact, store)
    add(superseded, store)
    _add_query_arguments(add(query, tables, out))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("portcullis").setLevel(logging.INFO)
    args.run(get_session(dict(setting.split("=", 1) for setting in args.conf)), args)
