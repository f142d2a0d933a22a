"""Raw tables as delivered by the source systems: no key constraints, and every column is nullable."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.session import run_concurrently
from spokehouse.sources import files

RAW_SCHEMAS = {
    "bike_rentals": (
        "rental_id bigint, bike_id bigint, user_id bigint, start_station_id bigint, end_station_id bigint, "
        "start_t string, end_t string"
    ),
    "rentals_archive_2022": "rental_id bigint, bike_id bigint, user_id bigint, start_t string, end_t string",
    "bikes": "bike_id bigint, bike_type string, model_name string, status string, commissioning_date date",
    "bike_stations": (
        "station_id bigint, station_name string, latitude string, longitude string, capacity int, city_id bigint"
    ),
    "cities": "city_id bigint, city_name string, region string",
    "user_accounts": (
        "user_id bigint, first_name string, last_name string, email string, birthdate string, "
        "registration_date string, subscription_id bigint"
    ),
    "subscriptions": "subscription_id bigint, subscription_type string, price_eur decimal(12,2)",
    "weather_forecast_hourly": (
        "forecast_time timestamp_ntz, city_id bigint, temperature_celsius double, precipitation_mm double"
    ),
    "bike_maintenance_logs": (
        "log_id bigint, bike_id bigint, issue_description string, report_date string, cost_eur decimal(12,2)"
    ),
    "marketing_campaigns": (
        "campaign_id bigint, campaign_name string, start_date date, end_date date, budget_eur decimal(12,2)"
    ),
    "user_session_logs": (
        "session_id bigint, user_id bigint, device_type string, login_time timestamp_ntz, duration_seconds int"
    ),
    "daily_activity_summary_old": "summary_date date, total_rentals bigint, total_revenue_eur decimal(12,2)",
    "customer_records": (
        "id_client string, nom string, prenom string, email string, telephone string, code_postal string, "
        "ville string, montant_achat double"
    ),
}

# Only sites that ran the legacy system have this table, so jobs skip it when it is missing.
LEGACY_SUMMARY = "daily_activity_summary_old"


def raw_path(raw_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return files.join_path(raw_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table))


class RawTables(Mapping[str, DataFrame]):
    """The raw tables in a directory, keyed by name and loaded lazily."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, table)

    def __contains__(self, table: object) -> bool:
        return table in RAW_SCHEMAS and files.exists(
            self.spark, raw_path(self.raw_dir, table)
        )

    def __iter__(self) -> Iterator[str]:
        files.require_input(self.spark, self.raw_dir)
        return (table for table in RAW_SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def check(self, tables: Iterable[str]) -> None:
        """Validate that the tables exist with their declared columns and types, reporting all errors at once."""
        errors_by_table = run_concurrently(self.spark, self._problems, tables)
        messages = [
            f"{table}: {error}"
            for table, errors in errors_by_table.items()
            for error in errors
        ]
        if messages:
            raise ValueError(
                "the raw tables do not match their schemas:\n" + "\n".join(messages)
            )

    def _problems(self, table: str) -> list[str]:
        if table not in self:
            return ["the table is missing"]
        actual_types = dict(
            self.spark.read.parquet(raw_path(self.raw_dir, table)).dtypes
        )
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(RAW_SCHEMAS[table])
        }
        return [
            f"{name} should be {expected} but is {actual_types.get(name, 'missing')}"
            for name, expected in expected_types.items()
            if actual_types.get(name) != expected
        ]
