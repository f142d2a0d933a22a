"""Load jobs for individual warehouse tables and full warehouse refreshes.

Each single-table job overwrites its table in ``database`` and returns the written table. If no database
is given, it writes to a scratch database that exists for the lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of
from spokehouse.plans.access import (
    GOLD_GRANTS,
    Grants,
    publish_role_rows,
    get_row_policies,
)
from spokehouse.plans.gold import GOLD_TABLE, build_gold
from spokehouse.plans.silver import (
    SILVER_TABLES,
    TRIP_DAY_COLUMN,
    TRIPS_TABLE,
    Silver,
    Source,
    clean_table,
    load_silver,
)
from spokehouse.session import run_concurrently
from spokehouse.sources import files
from spokehouse.sources.catalog import Database, count_tables, rebuild_layer
from spokehouse.sources.raw import LEGACY_SUMMARY, RawTables, raw_path


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    database: Database,
    publish_dir: str | None = None,
    grants: Grants = GOLD_GRANTS,
    by_day: bool = True,
) -> DataFrame:
    """Rebuild ``database`` from the raw tables and return each table's layer and row count.

    Inputs are validated before the target is modified. Gold is built from the stored Silver tables, and
    the role datasets are published last, by default in the database's ``published`` directory. Every
    step overwrites its output, so an interrupted run is safe to retry. ``by_day`` partitions
    the trips and Gold by day, enabling partition pruning on date filters.
    """
    for role in grants:
        get_row_policies(grants, role, GOLD_TABLE)
    if publish_dir is not None:
        files.require_disjoint_paths(spark, raw_dir, publish_dir)
    silver = rebuild_silver(spark, raw_dir, database, by_day)
    gold = database.write(
        GOLD_TABLE, build_gold(silver), ["rental_date"] if by_day else []
    )
    publish_dir = publish_dir or files.join_path(database.create(), "published")
    publish_role_rows({GOLD_TABLE: gold}, GOLD_TABLE, publish_dir, grants)
    return _build_load_report(database)


def rebuild_silver(
    spark: SparkSession, raw_dir: str, database: Database, by_day: bool = False
) -> Silver:
    """Validate the raw tables, clear ``database`` and write every Silver table to it."""
    raw = RawTables(spark, raw_dir)
    tables = [
        table for table in SILVER_TABLES if table != LEGACY_SUMMARY or table in raw
    ]
    raw.check(sorted({name for table in tables for name in SILVER_TABLES[table][1]}))
    files.require_disjoint_paths(spark, raw_dir, database.create())
    cleaned_tables = {table: clean_table(raw, table) for table in tables}
    if by_day:
        cleaned_tables[TRIPS_TABLE] = cleaned_tables[TRIPS_TABLE].withColumn(
            TRIP_DAY_COLUMN, date_of("start_time")
        )
    stored_tables = rebuild_layer(database, cleaned_tables, [TRIP_DAY_COLUMN])
    return Silver(lambda table: stored_tables[table].drop(TRIP_DAY_COLUMN))


def dry_run_warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run :func:`refresh_warehouse` in a scratch database to validate a delivery before it goes live.

    The scratch database is never queried by date, so its tables are not partitioned by day.
    """
    return refresh_warehouse(spark, raw_dir, Database.scratch(spark), by_day=False)


def refresh_silver(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Rebuild only the Silver layer and return each table's row count."""
    database = database or Database.scratch(spark)
    rebuild_silver(spark, raw_dir, database)
    return _build_load_report(database)


def gold_daily_activity(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Write Gold: rentals, mean duration and unique riders per day, city, station, bike type and subscription."""
    return (database or Database.scratch(spark)).write(
        GOLD_TABLE, build_gold(load_silver(spark, source))
    )


def write_silver_table(
    raw: Mapping[str, DataFrame], table: str, database: Database | None = None
) -> DataFrame:
    """Clean and write one Silver table."""
    cleaned_df = clean_table(raw, table)
    return (database or Database.scratch(cleaned_df.sparkSession)).write(
        table, cleaned_df
    )


def load_silver_stations(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load stations into Silver, deduplicated by name and city, with numeric coordinates."""
    return write_silver_table(RawTables(spark, raw_dir), "bikes_station", database)


def silver_bikes(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load bikes into Silver with normalised type labels."""
    return write_silver_table(RawTables(spark, raw_dir), "bikes", database)


def load_silver_users(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load rider accounts with a plausible birth year into Silver, parsing their dates."""
    return write_silver_table(RawTables(spark, raw_dir), "user_accounts", database)


def load_silver_rentals(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load rentals lasting at least two minutes into Silver as trips."""
    return write_silver_table(RawTables(spark, raw_dir), "bikes_rentals", database)


def load_silver_rental_archive(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load archived rentals lasting at least two minutes into Silver as trips."""
    return write_silver_table(
        RawTables(spark, raw_dir), "rental_archives_2022", database
    )


def load_silver_cities(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load cities into Silver, ensuring each has a region."""
    return write_silver_table(RawTables(spark, raw_dir), "cities", database)


def load_silver_weather(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load hourly forecasts into Silver, filling missing measurements with zero."""
    return write_silver_table(
        RawTables(spark, raw_dir), "weather_forecast_hourly", database
    )


def silver_maintenance(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load fault reports that reference a bike into Silver, with their report date."""
    return write_silver_table(
        RawTables(spark, raw_dir), "bike_maintenance_logs", database
    )


def load_silver_campaigns(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load marketing campaigns that have a start date into Silver."""
    return write_silver_table(
        RawTables(spark, raw_dir), "marketing_campaigns", database
    )


def load_silver_subscriptions(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load subscription plans into Silver, ensuring each has a type."""
    return write_silver_table(RawTables(spark, raw_dir), "subscriptions", database)


def load_silver_sessions(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load login sessions into Silver with their device, start time and end time."""
    return write_silver_table(RawTables(spark, raw_dir), "user_session_logs", database)


def load_silver_daily_summary(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the legacy system's daily totals into Silver, for sites that have them."""
    return write_silver_table(RawTables(spark, raw_dir), LEGACY_SUMMARY, database)


def table_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register a delivery's tables in the ``crm`` and ``raw`` schemas, and list them with row counts."""
    schemas = {"crm": Database.scratch(spark), "raw": Database.scratch(spark)}
    for database in schemas.values():
        database.create()

    def register_table(table: str) -> None:
        schemas["crm" if table == "customer_records" else "raw"].attach(
            table, raw_path(raw_dir, table)
        )

    run_concurrently(spark, register_table, RawTables(spark, raw_dir))
    return count_tables(spark, schemas)


def _build_load_report(database: Database) -> DataFrame:
    layer = F.when(F.col("table_name") == GOLD_TABLE, "gold").otherwise("silver")
    counts = count_tables(database.spark, {database.name: database})
    return counts.select("table_name", layer.alias("layer"), "row_count")
