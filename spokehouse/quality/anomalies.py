"""Count the raw rows that violate each cleaning rule, using the same expressions as the rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.numeric import parse_decimal
from spokehouse.functions.temporal import parse_mixed_date, parse_time, written_year
from spokehouse.functions.text import normalise_label
from spokehouse.operators.frames import union_with_label
from spokehouse.operators.joins import flag_known
from spokehouse.plans import silver
from spokehouse.sources.raw import LEGACY_SUMMARY, RawTables

# Maps each check name to an aggregate expression that counts the failing rows.
Checks = dict[str, Column]


def anomaly_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return failing and total row counts per table and check, scanning each table once.

    Checks are independent, so a row can fail more than one. Checks with no failures report zero.
    """
    raw_tables = RawTables(spark, raw_dir)
    table_checks = {
        table: (raw_tables[table], checks)
        for table, checks in _row_checks().items()
        if _is_table_expected(raw_tables, table)
    }
    stations_df = flag_known(
        raw_tables["bike_stations"], raw_tables["cities"], "city_id", "has_city"
    )
    table_checks["bike_stations"] = (stations_df, _station_checks())
    for table in ("bike_rentals", "rentals_archive_2022"):
        table_checks[table] = (
            silver.with_trip_times(raw_tables[table]),
            _rental_checks(),
        )
    return union_with_label(
        {table: run_checks(*check_args) for table, check_args in table_checks.items()},
        "table_name",
    )


def run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate all checks in a single aggregation and return one row per check."""
    check_structs = [
        F.struct(F.lit(name).alias("check_name"), count.alias("bad_rows"))
        for name, count in checks.items()
    ]
    counts_df = df.agg(
        F.array(*check_structs).alias("checks"), F.count("*").alias("total_rows")
    )
    return counts_df.select(F.inline("checks"), "total_rows")


def _is_table_expected(raw_tables: RawTables, table: str) -> bool:
    return table != LEGACY_SUMMARY or table in raw_tables


def _null_checks(*columns: str) -> Checks:
    return {f"null_{name}": F.count_if(F.col(name).isNull()) for name in columns}


def _parse_checks(parser: Callable[[Column], Column], *columns: str) -> Checks:
    return {
        f"bad_{name}": F.count_if(
            F.col(name).isNotNull() & parser(F.col(name)).isNull()
        )
        for name in columns
    }


def _row_checks() -> dict[str, Checks]:
    bike_type = F.col("bike_type")
    is_nonstandard_type = (
        normalise_label(bike_type, silver.BIKE_TYPE_SYNONYMS) != bike_type
    )
    is_plausible_birth_year = (
        written_year(F.col("birthdate")) > silver.LAST_IMPLAUSIBLE_BIRTH_YEAR
    )
    return {
        "bikes": {
            **_null_checks("bike_id", "status"),
            "nonstandard_bike_type": F.count_if(is_nonstandard_type),
        },
        "user_accounts": {
            **_null_checks("user_id"),
            **_parse_checks(parse_mixed_date, "birthdate", "registration_date"),
            "birth_year": F.count("*") - F.count_if(is_plausible_birth_year),
        },
        "cities": _null_checks("city_id", "region"),
        "weather_forecast_hourly": _null_checks(
            "forecast_time", "temperature_celsius", "precipitation_mm"
        ),
        "bike_maintenance_logs": {
            **_null_checks("bike_id"),
            **_parse_checks(parse_time, "report_date"),
        },
        "marketing_campaigns": _null_checks("start_date", "budget_eur"),
        "subscriptions": _null_checks("subscription_id", "subscription_type"),
        "user_session_logs": _null_checks("login_time", "device_type"),
        LEGACY_SUMMARY: _null_checks("summary_date", "total_rentals"),
    }


def _station_checks() -> Checks:
    return {
        **_null_checks("station_name", "latitude", "longitude", "capacity"),
        **_parse_checks(parse_decimal, "latitude", "longitude"),
        "orphan_city": F.count_if(~F.col("has_city")),
        "duplicate_station": F.count("*")
        - F.count_distinct(F.struct("station_name", "city_id")),
    }


def _rental_checks() -> Checks:
    return {
        **_null_checks("start_t", "end_t"),
        "bad_start_t": F.count("start_t") - F.count("start_time"),
        "bad_end_t": F.count("end_t") - F.count("end_time"),
        "invalid_trip": F.count_if(~silver.is_valid_trip()),
    }
