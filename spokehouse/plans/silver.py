"""The Silver layer: one cleaning function per raw table.

Cleaning casts types, renames columns, fills defaults and drops invalid rows. Only stations are
deduplicated; every other table retains duplicate rows and ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of, is_valid_span, parse_time
from spokehouse.operators import cleaning as ops
from spokehouse.operators.skew import HotKeyProfile
from spokehouse.sources.catalog import Database
from spokehouse.sources.raw import RawTables

# Business rules: shorter rentals are failed undockings, and birth years up to the cutoff are data entry errors.
MIN_TRIP_DURATION = timedelta(minutes=2)
LAST_IMPLAUSIBLE_BIRTH_YEAR = 1920

# Labels that the dashboards expect for electric bikes and for missing values.
BIKE_TYPE_SYNONYMS = {"e-bike": "Electrique", "electrique": "Electrique"}
UNKNOWN = "unknown"
UNKNOWN_REGION = "Region Inconnue"
DEFAULT_SUBSCRIPTION = "Standard"

TRIPS_TABLE = "bikes_rentals"

# Optional partition column of the warehouse trips table. It is dropped on read.
TRIP_DAY_COLUMN = "start_day"

TRIP_IDS = [
    ("rental_id", "id"),
    "bike_id",
    "user_id",
    ("start_station_id", "station_start_id"),
    ("end_station_id", "station_end_id"),
]
TRIP_SCHEMA = (
    "id bigint, bike_id bigint, user_id bigint, station_start_id bigint, station_end_id bigint, "
    "start_time timestamp_ntz, end_time timestamp_ntz, duration_minutes double"
)


def clean_stations(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep named stations with parsable coordinates in a known city.

    Deduplicates by name and city, keeping the lowest id.
    """
    return (
        stations.transform(ops.parse_numeric, ["latitude", "longitude"])
        .transform(ops.require_not_null, ["station_name", "latitude", "longitude"])
        .transform(ops.drop_orphans, cities, "city_id")
        .transform(ops.fill_defaults, {"capacity": 0})
        .transform(
            ops.dedupe_by_key,
            ["station_name", "city_id"],
            [F.asc_nulls_last("station_id"), "latitude", "longitude", "capacity"],
        )
        .select(
            "station_id", "station_name", "latitude", "longitude", "capacity", "city_id"
        )
    )


def clean_bikes(bikes: DataFrame) -> DataFrame:
    """Keep bikes with an id, normalise their type labels and fill missing statuses."""
    return (
        bikes.transform(ops.require_not_null, ["bike_id"])
        .transform(ops.normalize_labels, "bike_type", BIKE_TYPE_SYNONYMS)
        .transform(ops.fill_defaults, {"status": UNKNOWN})
        .select("bike_id", "bike_type", "model_name", "status", "commissioning_date")
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Keep accounts with an id and a plausible birth year, and parse their dates."""
    return (
        users.transform(ops.require_not_null, ["user_id"])
        .transform(ops.filter_year_after, "birthdate", LAST_IMPLAUSIBLE_BIRTH_YEAR)
        .transform(ops.parse_mixed_dates, ["birthdate", "registration_date"])
        .withColumnRenamed("subscription_id", "sub_id")
        .select(
            "user_id",
            "first_name",
            "last_name",
            "email",
            "birthdate",
            "registration_date",
            "sub_id",
        )
    )


def with_trip_times(rentals: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time`` timestamps to raw rentals, null where parsing fails."""
    return rentals.withColumns(
        {"start_time": F.col("start_t"), "end_time": F.col("end_t")}
    ).transform(
        ops.cast_temporal, {"start_time": "timestamp_ntz", "end_time": "timestamp_ntz"}
    )


def is_valid_trip() -> Column:
    """Return whether a row of :func:`with_trip_times` passes trip validation. Never null."""
    return is_valid_span(
        F.col("start_time"), F.col("end_time"), MIN_TRIP_DURATION
    ).eqNullSafe(True)


def _build_valid_trips(
    rentals: DataFrame, id_columns: list[str | tuple[str, str]]
) -> DataFrame:
    return (
        with_trip_times(rentals)
        .transform(ops.filter_valid_spans, "start_time", "end_time", MIN_TRIP_DURATION)
        .transform(ops.add_duration_minutes, "start_time", "end_time")
        .transform(
            ops.select_rename,
            [*id_columns, "start_time", "end_time", "duration_minutes"],
        )
    )


def clean_rentals(rentals: DataFrame) -> DataFrame:
    """Convert rentals with parsable timestamps and a valid duration to trips. Supports streaming input."""
    return _build_valid_trips(rentals, TRIP_IDS)


def build_rental_skew_profile(rentals: DataFrame) -> DataFrame:
    """Select rental ids and start times with Silver column names. The result is unfiltered, so sampling is cheap."""
    with_start_time = rentals.withColumn("start_time", parse_time(F.col("start_t")))
    return ops.select_rename(with_start_time, [*TRIP_IDS, "start_time"])


def clean_rental_archive(archive: DataFrame) -> DataFrame:
    """Apply trip validation to the legacy system's rentals, which have no station ids."""
    return _build_valid_trips(
        archive, [("rental_id", "archive_id"), "bike_id", "user_id"]
    )


def clean_cities(cities: DataFrame) -> DataFrame:
    """Keep cities with an id and fill missing regions."""
    return (
        cities.transform(ops.require_not_null, ["city_id"])
        .transform(ops.fill_defaults, {"region": UNKNOWN_REGION})
        .select("city_id", "city_name", "region")
    )


def clean_weather(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a timestamp and fill missing temperature and precipitation with zero."""
    return (
        forecasts.transform(ops.require_not_null, ["forecast_time"])
        .transform(ops.fill_defaults, {"temperature_celsius": 0, "precipitation_mm": 0})
        .withColumnRenamed("forecast_time", "date_time")
        .select("date_time", "city_id", "temperature_celsius", "precipitation_mm")
    )


def clean_maintenance(logs: DataFrame) -> DataFrame:
    """Keep maintenance logs with a bike id and cast their date or timestamp strings to dates."""
    return (
        logs.transform(ops.require_not_null, ["bike_id"])
        .transform(ops.cast_temporal, {"report_date": "date"})
        .withColumnsRenamed(
            {"log_id": "maintenance_id", "report_date": "maintenance_date"}
        )
        .select(
            "maintenance_id",
            "bike_id",
            "issue_description",
            "maintenance_date",
            "cost_eur",
        )
    )


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep campaigns with a start date and fill missing budgets with zero."""
    return (
        campaigns.transform(ops.require_not_null, ["start_date"])
        .transform(ops.fill_defaults, {"budget_eur": 0})
        .select("campaign_id", "campaign_name", "start_date", "end_date", "budget_eur")
    )


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep subscription plans with an id and fill missing types."""
    return (
        subscriptions.transform(ops.require_not_null, ["subscription_id"])
        .transform(ops.fill_defaults, {"subscription_type": DEFAULT_SUBSCRIPTION})
        .transform(
            ops.select_rename,
            [
                ("subscription_id", "sub_id"),
                ("subscription_type", "sub_type"),
                "price_eur",
            ],
        )
    )


def clean_sessions(logins: DataFrame) -> DataFrame:
    """Keep logins with a timestamp, fill missing device types and add ``end_time``. Supports streaming input."""
    return (
        logins.transform(ops.require_not_null, ["login_time"])
        .transform(ops.fill_defaults, {"device_type": UNKNOWN})
        .transform(ops.add_end_time, "login_time", "duration_seconds")
        .withColumnRenamed("login_time", "start_time")
        .select(
            "session_id",
            "user_id",
            "device_type",
            "start_time",
            "end_time",
            "duration_seconds",
        )
    )


def clean_daily_summary(summary: DataFrame) -> DataFrame:
    """Keep the legacy system's daily totals that have a date and fill missing rental counts with zero."""
    return (
        summary.transform(ops.require_not_null, ["summary_date"])
        .transform(ops.fill_defaults, {"total_rentals": 0})
        .transform(
            ops.select_rename,
            [("summary_date", "date"), "total_rentals", "total_revenue_eur"],
        )
    )


# Maps each Silver table name to its cleaning function and raw input tables.
SILVER_TABLES: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "bikes_rentals": (clean_rentals, ["bike_rentals"]),
    "rental_archives_2022": (clean_rental_archive, ["rentals_archive_2022"]),
    "user_session_logs": (clean_sessions, ["user_session_logs"]),
    "bikes_station": (clean_stations, ["bike_stations", "cities"]),
    "bikes": (clean_bikes, ["bikes"]),
    "user_accounts": (clean_users, ["user_accounts"]),
    "cities": (clean_cities, ["cities"]),
    "weather_forecast_hourly": (clean_weather, ["weather_forecast_hourly"]),
    "bike_maintenance_logs": (clean_maintenance, ["bike_maintenance_logs"]),
    "marketing_campaigns": (clean_campaigns, ["marketing_campaigns"]),
    "subscriptions": (clean_subscriptions, ["subscriptions"]),
    "daily_activity_summary_old": (clean_daily_summary, ["daily_activity_summary_old"]),
}


def clean_table(raw: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Build the named Silver table from its raw input tables."""
    clean_fn, input_tables = SILVER_TABLES[table_name]
    return clean_fn(*(raw[name] for name in input_tables))


def _table_property(name: str) -> property:
    return property(
        lambda silver: silver.table(name), doc=f"The Silver table ``{name}``."
    )


class Silver:
    """The Silver tables, either cleaned on the fly from raw tables or read from a warehouse."""

    trips = _table_property("bikes_rentals")
    archived_trips = _table_property("rental_archives_2022")
    sessions = _table_property("user_session_logs")
    stations = _table_property("bikes_station")
    bikes = _table_property("bikes")
    users = _table_property("user_accounts")
    cities = _table_property("cities")
    weather = _table_property("weather_forecast_hourly")
    maintenance = _table_property("bike_maintenance_logs")
    campaigns = _table_property("marketing_campaigns")
    subscriptions = _table_property("subscriptions")

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        raw: Mapping[str, DataFrame] | None = None,
    ):
        self.table = cache(load_table)
        self._raw = raw

    @cached_property
    def trip_profile(self) -> DataFrame:
        """The cheapest DataFrame to scan for the trips' hot keys."""
        return (
            self.trips
            if self._raw is None
            else build_rental_skew_profile(self._raw["bike_rentals"])
        )

    @cached_property
    def hot_trip_keys(self) -> HotKeyProfile:
        """Hot bike, user and start station keys, computed in one pass when a join first needs any of them."""
        return HotKeyProfile(
            self.trip_profile, ["bike_id", "user_id", "station_start_id"]
        )

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> Silver:
        """Create a Silver layer that cleans the raw tables as part of each query."""
        return cls(lambda name: clean_table(raw, name), raw)

    @classmethod
    def stored(
        cls, database: Database, days: tuple[date, date] | None = None
    ) -> Silver:
        """Read the Silver tables from a warehouse, so downstream jobs do not repeat the cleaning.

        If ``days`` is set, only trips that start within that inclusive date range are read.
        """

        def load_table(name: str) -> DataFrame:
            df = database.open(name)
            if days and name == TRIPS_TABLE:
                trip_date = (
                    F.col(TRIP_DAY_COLUMN)
                    if TRIP_DAY_COLUMN in df.columns
                    else date_of("start_time")
                )
                df = df.filter(trip_date.between(*days))
            return df.drop(TRIP_DAY_COLUMN)

        return cls(load_table)


# Input to an analysis: the raw data directory or an existing Silver instance.
Source = str | Silver


def load_silver(spark: SparkSession, source: Source) -> Silver:
    """Return the Silver layer of ``source``."""
    return (
        source
        if isinstance(source, Silver)
        else Silver.from_raw(RawTables(spark, source))
    )
