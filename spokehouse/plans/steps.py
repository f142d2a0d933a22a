"""Individual cleaning steps applied to raw tables, for inspecting each rule in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.numeric import PLAIN_DECIMAL
from spokehouse.operators import cleaning as ops
from spokehouse.operators.frames import count_by_group, preview
from spokehouse.plans import silver
from spokehouse.sources.raw import read_raw


def rename_rental_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Select the rental and station ids, renamed to their warehouse column names."""
    column_mapping = {
        "rental_id": "id",
        "start_station_id": "station_start_id",
        "end_station_id": "station_end_id",
    }
    return ops.select_rename(read_raw(spark, raw_dir, "bike_rentals"), column_mapping)


def rentals_with_both_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the rentals with non-null start and end time strings, whether or not they can be parsed."""
    return ops.require_not_null(
        read_raw(spark, raw_dir, "bike_rentals"), ["start_t", "end_t"]
    )


def rentals_with_parsed_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every rental with its parsed timestamps alongside the raw strings."""
    return silver.with_trip_times(read_raw(spark, raw_dir, "bike_rentals"))


def rentals_with_duration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every rental with its duration, including those that fail trip validation."""
    return ops.add_duration_minutes(
        rentals_with_parsed_times(spark, raw_dir), "start_time", "end_time"
    )


def rentals_with_valid_duration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the rentals that pass trip validation, with their raw columns intact."""
    parsed_rentals = rentals_with_parsed_times(spark, raw_dir)
    return ops.filter_valid_spans(
        parsed_rentals, "start_time", "end_time", silver.MIN_TRIP_DURATION
    )


def rentals_of_known_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the rentals whose user has an account."""
    rentals = read_raw(spark, raw_dir, "bike_rentals")
    accounts = read_raw(spark, raw_dir, "user_accounts")
    return ops.drop_orphans(rentals, accounts, "user_id")


def deduplicate_rentals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicate rentals by id, keeping the first row ordered by the other columns (ascending, nulls last)."""
    rentals = read_raw(spark, raw_dir, "bike_rentals")
    return ops.dedupe_by_key(
        rentals, ["rental_id"], [F.asc_nulls_last(name) for name in rentals.columns[1:]]
    )


def rentals_per_start_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count raw rentals per start station id, including null and unknown ids."""
    return count_by_group(
        read_raw(spark, raw_dir, "bike_rentals"), ["start_station_id"]
    )


def preview_rentals(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` raw rentals, ordered by all columns."""
    rentals = read_raw(spark, raw_dir, "bike_rentals")
    return preview(rentals, n, rentals.columns)


def select_rental_string_and_numeric_columns(
    spark: SparkSession, raw_dir: str
) -> DataFrame:
    """Select the rentals' first string column and first numeric column."""
    return ops.select_by_type(read_raw(spark, raw_dir, "bike_rentals"))


def stations_with_decimal_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the stations whose latitude and longitude are both plain decimal strings."""
    return ops.filter_pattern(
        read_raw(spark, raw_dir, "bike_stations"),
        ["latitude", "longitude"],
        PLAIN_DECIMAL,
    )


def stations_with_parsed_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every station with its coordinates parsed as numbers, null where parsing fails."""
    return ops.parse_numeric(
        read_raw(spark, raw_dir, "bike_stations"), ["latitude", "longitude"]
    )


def bikes_with_standard_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every bike with its normalised type label."""
    return ops.normalize_labels(
        read_raw(spark, raw_dir, "bikes"), "bike_type", silver.BIKE_TYPE_SYNONYMS
    )


def accounts_with_plausible_birth_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the accounts with a plausible birth year, leaving their dates as strings."""
    accounts = read_raw(spark, raw_dir, "user_accounts")
    return ops.filter_year_after(
        accounts, "birthdate", silver.LAST_IMPLAUSIBLE_BIRTH_YEAR
    )


def accounts_with_parsed_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every account with its birth and registration dates parsed, null where parsing fails."""
    return ops.parse_mixed_dates(
        read_raw(spark, raw_dir, "user_accounts"), ["birthdate", "registration_date"]
    )


def logins_with_default_device(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every login, filling missing device types with a default."""
    return ops.fill_defaults(
        read_raw(spark, raw_dir, "user_session_logs"), {"device_type": silver.UNKNOWN}
    )


def logins_with_end_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every login with its session end time."""
    return ops.add_end_time(
        read_raw(spark, raw_dir, "user_session_logs"), "login_time", "duration_seconds"
    )
