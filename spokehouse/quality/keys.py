"""Audit key uniqueness and referential integrity, which the source systems do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.frames import count_by_group, union_all, union_with_label
from spokehouse.operators.skew import shuffle_once_if_even
from spokehouse.sources.raw import RawTables

# Primary key column of each table that feeds Gold.
ID_COLUMNS = {
    "bike_rentals": "rental_id",
    "bikes": "bike_id",
    "bike_stations": "station_id",
    "cities": "city_id",
    "user_accounts": "user_id",
    "subscriptions": "subscription_id",
}


class ForeignKey(NamedTuple):
    """A column that references the primary key of a parent table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("bike_rentals", "bike_id", "bikes"),
    ForeignKey("bike_rentals", "user_id", "user_accounts"),
    ForeignKey("bike_rentals", "start_station_id", "bike_stations"),
    ForeignKey("bike_rentals", "end_station_id", "bike_stations"),
    ForeignKey("rentals_archive_2022", "bike_id", "bikes"),
    ForeignKey("rentals_archive_2022", "user_id", "user_accounts"),
    ForeignKey("bike_maintenance_logs", "bike_id", "bikes"),
    ForeignKey("user_session_logs", "user_id", "user_accounts"),
    ForeignKey("user_accounts", "subscription_id", "subscriptions"),
    ForeignKey("bike_stations", "city_id", "cities"),
    ForeignKey("weather_forecast_hourly", "city_id", "cities"),
)


def duplicate_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the duplicate keys that inflate Gold. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    raw_tables = RawTables(spark, raw_dir)
    return union_with_label(
        {
            table: find_duplicate_keys(raw_tables[table], key)
            for table, key in ID_COLUMNS.items()
        },
        "table_name",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total and distinct row counts."""
    non_null_df = shuffle_once_if_even(df.filter(F.col(key).isNotNull()), [key])
    return (
        count_by_group(non_null_df, df.columns, "copies")
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def orphan_reference_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each foreign key, count the rows and distinct ids with no match in the parent table.

    Each table is scanned once for all its foreign keys and pre-aggregated to one row per id, so
    hot keys do not skew the join.
    """
    raw_tables = RawTables(spark, raw_dir)
    parent_tables = sorted({fk.parent for fk in FOREIGN_KEYS})
    parent_ids_df = union_with_label(
        {
            name: raw_tables[name].select(F.col(ID_COLUMNS[name]).alias("id"))
            for name in parent_tables
        },
        "parent",
    )
    fk_counts_df = _count_foreign_key_values(spark, raw_tables, FOREIGN_KEYS)
    is_orphan = F.col("id").isNotNull() & F.col("is_known").isNull()
    return (
        fk_counts_df.join(
            parent_ids_df.distinct().withColumn("is_known", F.lit(True)),
            ["parent", "id"],
            "left",
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_rows"),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _count_foreign_key_values(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count rows per foreign key and id. Every foreign key gets a null-id row, even if its table is empty."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        table_fks = [
            (index, fk.column)
            for index, fk in enumerate(foreign_keys)
            if fk.table == table
        ]
        fk_structs = [
            F.struct(F.lit(index).alias("key"), F.col(name).alias("id"))
            for index, name in table_fks
        ]
        return raw_tables[table].select(
            F.inline(F.array(*fk_structs)), F.lit(1).alias("rows")
        )

    def get_fk_field(field: str) -> Column:
        return F.get(F.lit([getattr(fk, field) for fk in foreign_keys]), "key")

    zero_counts_df = spark.range(len(foreign_keys), numPartitions=1).select(
        F.col("id").cast("int").alias("key"), F.lit(0).alias("rows")
    )
    return (
        union_all(
            [
                *map(unpivot_foreign_keys, sorted({fk.table for fk in foreign_keys})),
                zero_counts_df,
            ]
        )
        .groupBy("key", "id")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "table_name": get_fk_field("table"),
                "column_name": get_fk_field("column"),
                "parent": get_fk_field("parent"),
            }
        )
    )
