"""The ``spokehouse`` command."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.crypto import Key, MountedKey
from spokehouse.operators.cleaning import (
    find_first_string_and_numeric_columns,
    select_rename,
)
from spokehouse.plans.dimension_changes import refresh_gold_dimensions
from spokehouse.plans.gold import GOLD_TABLE
from spokehouse.plans.incremental import CurrentRentals, IncrementalGold
from spokehouse.plans.loads import refresh_warehouse
from spokehouse.plans.silver import Silver, Source, clean_rentals, load_silver
from spokehouse.privacy.release import load_customer_files, release_customer_file
from spokehouse.privacy.roles import CUSTOMER_POLICY, export_role_views, preview_role
from spokehouse.privacy.withdrawal import revoke_role_access
from spokehouse.quality.reconciliation import gold_reconciliation
from spokehouse.reports import GOLD_REPORTS, RAW_REPORTS, REPORTS
from spokehouse.session import build_session
from spokehouse.sources import files
from spokehouse.sources.catalog import Database
from spokehouse.sources.conversion import (
    CODECS,
    StoredDataset,
    compare_storage,
    convert_csv,
    measure_read_seconds,
)
from spokehouse.sources.csv import csv_export, csv_scan_text
from spokehouse.sources.parquet import parquet_export
from spokehouse.sources.raw import RAW_SCHEMAS
from spokehouse.streaming.aggregates import (
    LiveBikePositions,
    LiveGold,
    LiveStationDepartures,
)
from spokehouse.streaming.ingest import (
    LiveDistinctRentals,
    LiveMarketingView,
    LiveTrips,
)
from spokehouse.streaming.live import LiveTable, read_raw_stream
from spokehouse.streaming.sequences import LiveConversions, LiveJourneys

SECRET_KEY_ENV_VAR = "SPOKEHOUSE_SECRET_KEY"

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "trips": LiveTrips,
    "distinct-rentals": LiveDistinctRentals,
    "gold": LiveGold,
    "station-departures": LiveStationDepartures,
    "bike-positions": LiveBikePositions,
    "journeys": LiveJourneys,
    "conversions": LiveConversions,
    "marketing-view": LiveMarketingView,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def refresh(args: argparse.Namespace) -> None:
    """Rebuild the warehouse: Silver, Gold, then each role's dataset."""
    spark = _get_session()
    database = Database(spark, args.database, args.location)
    _show(
        refresh_warehouse(
            spark, args.raw_dir, database, args.publish_dir, by_day=args.by_day
        )
    )


def reconcile(args: argparse.Namespace) -> None:
    """Check a warehouse's Gold against the raw rentals, and fail if any day's total is unexplained."""
    spark = _get_session()
    gold = Database(spark, args.database, args.location).open(GOLD_TABLE)
    unexplained = (
        gold_reconciliation(spark, args.raw_dir, gold)
        .filter("unexplained != 0")
        .orderBy("rental_date")
    )
    if not unexplained.isEmpty():
        _show(unexplained)
        raise SystemExit("Gold does not match the raw rentals")


def changes(args: argparse.Namespace) -> None:
    """Apply new deliveries of bike, station and account changes to a stored Gold table."""
    spark = _get_session()
    files.require_disjoint_paths(spark, args.raw_dir, args.folder)
    refresh_gold_dimensions(spark, args.raw_dir, args.folder)


def republish(args: argparse.Namespace) -> None:
    """Bring the published role datasets in line with a new policy, emptying those of the roles that it omits."""
    key = _load_secret_key(args)
    policy = json.loads(Path(args.policy).read_text(encoding="utf-8"))
    folders = args.gold_dir, args.views_dir
    _show(
        revoke_role_access(
            _get_session(),
            args.raw_dir,
            key,
            *folders,
            policy["grants"],
            policy["columns"],
        )
    )


def load(args: argparse.Namespace) -> None:
    """Load imperfect customer CSV files, setting bad records aside, and count both kinds."""
    _show(load_customer_files(_get_session(), args.csv_path, args.out_dir).counts())


def merge(args: argparse.Namespace) -> None:
    """Merge one delivery of raw rentals into the current rentals or into Gold."""
    spark = _get_session()
    rentals = spark.read.schema(RAW_SCHEMAS["bike_rentals"]).parquet(args.rentals)
    if args.table == "rentals":
        CurrentRentals(spark, args.folder).apply(args.delivery, rentals)
    else:
        gold = IncrementalGold(
            spark, args.folder, load_silver(spark, _resolve_source(spark, args))
        )
        gold.apply(args.delivery, clean_rentals(rentals))


def convert(args: argparse.Namespace) -> None:
    """Convert CSV to Parquet, and compare sizes and read times."""
    spark = _get_session()
    copies = convert_csv(
        spark,
        args.csv_path,
        args.out_dir,
        args.codecs,
        args.missing,
        args.schema,
        args.multiline,
    )
    original = StoredDataset(
        args.csv_path, csv_scan_text(spark, args.csv_path, args.multiline)
    )
    datasets = {"csv": original, **copies}
    _show(compare_storage(datasets, "csv").orderBy("reduction_pct"))
    if args.time_reads:
        chosen = find_first_string_and_numeric_columns(
            copies[args.codecs[0]].rows.schema
        )
        for name, dataset in datasets.items():
            whole = measure_read_seconds(dataset.rows)
            narrow = measure_read_seconds(select_rename(dataset.rows, chosen))
            print(
                f"{name:14}all columns: {whole:.2f} s    {' and '.join(chosen)}: {narrow:.2f} s"
            )


def release(args: argparse.Namespace) -> None:
    """Protect a customer CSV, and optionally export one view of it per role."""
    key = _load_secret_key(args)
    spark = _get_session()
    if args.role_views:
        for path in (args.csv_path, args.out_path):
            files.require_disjoint_paths(spark, path, args.role_views)
    protected = release_customer_file(
        spark, args.csv_path, args.out_path, key, args.drop_source, args.load_dir
    )
    if args.role_views:
        export_role_views(protected, args.role_views)
    for role in args.preview:
        _show(preview_role(protected, role))


def report(args: argparse.Namespace) -> None:
    """Run an audit, analysis or model, and show or store its result."""
    job = REPORTS[args.name]
    secrets = (
        {"key": _load_secret_key(args)}
        if "key" in inspect.signature(job).parameters
        else {}
    )
    if job in RAW_REPORTS and not args.raw_dir:
        raise SystemExit(f"{args.name} reads the raw tables: give --raw-dir")
    spark = _get_session()
    source = _resolve_source(spark, args)
    if args.out:
        files.require_disjoint_paths(
            spark,
            args.raw_dir or Database(spark, args.database, args.location).create(),
            args.out,
        )
    result = job(
        spark,
        source.table(GOLD_TABLE) if args.database and job in GOLD_REPORTS else source,
        **secrets,
    )
    if args.out:
        (csv_export if args.format == "csv" else parquet_export)(result, args.out)
    else:
        _show(result)


def reports(_args: argparse.Namespace) -> None:
    """List the audits, analyses and models."""
    for name, job in REPORTS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def stream(args: argparse.Namespace) -> None:
    """Keep a live table current from folders in which Parquet files arrive."""
    kind = LIVE_TABLES[args.table]
    if len(args.feeds) != len(kind.FEEDS):
        raise SystemExit(
            f"{args.table} needs one folder for each of: {', '.join(kind.FEEDS)}"
        )
    spark = _get_session()
    feeds = [
        read_raw_stream(spark, folder, table, args.files_per_batch)
        for folder, table in zip(args.feeds, kind.FEEDS)
    ]
    if kind is LiveGold:
        live = LiveGold(
            spark, args.folder, load_silver(spark, _resolve_source(spark, args))
        )
    elif kind is LiveMarketingView:
        live = LiveMarketingView(spark, args.folder, _load_secret_key(args))
    else:
        live = kind(spark, args.folder)
    if args.every:
        live.start(*feeds, every=args.every, state_partitions=args.state_partitions)
        spark.streams.awaitAnyTermination()
    else:
        live.drain(*feeds, state_partitions=args.state_partitions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Data jobs for a bike-rental network."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ) -> Callable:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary, parents=shared
        )
        options.set_defaults(command=command)
        return options.add_argument

    keyed = argparse.ArgumentParser(add_help=False)
    keyed.add_argument(
        "--key-file",
        help=f"secret key file, mounted on every executor (default: ${SECRET_KEY_ENV_VAR})",
    )
    located = argparse.ArgumentParser(add_help=False)
    located.add_argument(
        "--location", help="the database's folder, if the catalog is not to choose it"
    )
    sourced = argparse.ArgumentParser(add_help=False, parents=[located])
    either = sourced.add_mutually_exclusive_group()
    either.add_argument("--raw-dir", help="read the raw tables in this folder")
    either.add_argument("--database", help="read the stored tables of this warehouse")

    argument = add(refresh, located)
    argument("raw_dir", help="folder of the raw tables")
    argument("database", help="database to empty and rebuild")
    argument(
        "--publish-dir",
        help="folder for the role datasets (default: inside the database's)",
    )
    argument(
        "--by-day",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="split trips and Gold by day",
    )

    argument = add(reconcile, located)
    argument("raw_dir", help="folder of the raw tables")
    argument("database", help="warehouse that was built from them")

    argument = add(changes)
    argument("raw_dir", help="folder of the raw tables and their change feeds")
    argument("folder", help="folder of the stored table")

    argument = add(republish, keyed)
    argument("raw_dir", help="folder of the raw tables")
    argument(
        "policy",
        help='JSON file: {"grants": {role: {table: [condition]}}, "columns": {role: [column]}}',
    )
    argument("gold_dir", help="folder of the roles' Gold datasets")
    argument("views_dir", help="folder of the roles' customer views")

    argument = add(load)
    argument("csv_path")
    argument("out_dir", help="folder for the accepted and the rejected records")

    argument = add(merge, sourced)
    argument("table", choices=["rentals", "gold"])
    argument("folder", help="folder of the stored table")
    argument(
        "delivery", type=int, help="the delivery's number; giving it again is harmless"
    )
    argument("rentals", help="Parquet file or folder of raw rentals")

    argument = add(convert)
    argument("csv_path")
    argument("out_dir")
    argument("--codecs", nargs="+", default=CODECS)
    argument(
        "--missing",
        nargs="+",
        default=(),
        metavar="TEXT",
        help="fields to read as null, such as NA",
    )
    argument(
        "--schema",
        help="column names and types, such as 'id bigint, name string' (default: inferred)",
    )
    argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether fields hold line breaks (default: look)",
    )
    argument(
        "--time-reads",
        action="store_true",
        help="also time a full and a two-column read of each format",
    )

    argument = add(release, keyed)
    argument("csv_path")
    argument("out_path")
    argument("--drop-source", action="store_true", help="leave the clear columns out")
    argument(
        "--load-dir",
        metavar="FOLDER",
        help="set bad records aside here instead of stopping",
    )
    argument("--role-views", metavar="FOLDER", help="also export one CSV per role here")
    argument(
        "--preview",
        nargs="+",
        default=[],
        choices=list(CUSTOMER_POLICY),
        help="print five rows of these views",
    )

    argument = add(report, sourced, keyed)
    argument(
        "name",
        choices=list(REPORTS),
        metavar="name",
        help="one of those that 'reports' lists",
    )
    argument("--out", help="store the result here instead of showing its first rows")
    argument("--format", choices=["parquet", "csv"], default="parquet")
    add(reports)

    argument = add(stream, sourced, keyed)
    argument("table", choices=list(LIVE_TABLES))
    argument("folder", help="folder of the live table and its checkpoints")
    argument(
        "feeds",
        nargs="+",
        help="input folder; for conversions, the logins' and then the rentals'",
    )
    argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    argument(
        "--files-per-batch",
        type=int,
        help="most files of each feed to take in one batch",
    )
    argument(
        "--state-partitions",
        type=int,
        help="number of state partitions, which the first run fixes for good",
    )
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.raw_dir and not args.database:
        raise SystemExit("give --raw-dir or --database")
    if (
        args.database
        and not args.location
        and not spark.catalog.databaseExists(args.database)
    ):
        raise SystemExit(
            f"the catalog has no database {args.database}: give its --location"
        )
    return args.raw_dir or Silver.stored(Database(spark, args.database, args.location))


def _load_secret_key(args: argparse.Namespace) -> Key:
    """Take the key from a file or the environment, since arguments show in the process list."""
    key = (
        MountedKey(os.path.abspath(args.key_file))
        if args.key_file
        else os.environ.get(SECRET_KEY_ENV_VAR)
    )
    if not key:
        raise SystemExit(
            f"a secret key is required: give --key-file or set {SECRET_KEY_ENV_VAR}"
        )
    return key


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)
