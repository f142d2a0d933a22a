"""Fleet utilisation, relocation and maintenance analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of, minutes_between, time_slot
from spokehouse.operators.cleaning import require_not_null
from spokehouse.operators.frames import count_by_group, union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_preceding_max
from spokehouse.operators.skew import shuffle_once_if_even
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.sources.scratch import materialize


def most_used_bikes(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` bikes of each type by trip count, with minutes used. Ties are broken by lowest bike ID."""
    silver = load_silver(spark, source)
    rank = F.row_number().over(
        Window.partitionBy("bike_type").orderBy(F.desc("trips"), "bike_id")
    )
    return (
        silver.trips.groupBy("bike_id")
        .agg(
            F.count("*").alias("trips"), F.sum("duration_minutes").alias("minutes_used")
        )
        .join(_bike_types(silver), "bike_id")
        .select(
            "bike_type", rank.alias("type_rank"), "bike_id", "trips", "minutes_used"
        )
        .filter(F.col("type_rank") <= k)
    )


def fleet_status_usage(
    spark: SparkSession, source: Source, idle_days: int = 30
) -> DataFrame:
    """Count never-used, idle and active bikes by type and status.

    A bike is idle if its last trip started more than ``idle_days`` before the latest trip in the network.
    """
    silver = load_silver(spark, source)
    usage = materialize(
        silver.trips.groupBy("bike_id").agg(
            F.count("*").alias("trips"), F.max(date_of("start_time")).alias("last_day")
        )
    )
    days_unused = F.col("days_unused")
    return (
        silver.bikes.select("bike_id", "bike_type", "status")
        .distinct()
        .join(usage, "bike_id", "left")
        .withColumn(
            "days_unused",
            F.datediff(usage.select(F.max("last_day")).scalar(), "last_day"),
        )
        .groupBy("bike_type", "status")
        .agg(
            F.count("*").alias("bikes"),
            F.zeroifnull(F.sum("trips")).alias("trips"),
            F.count_if(days_unused.isNull()).alias("never_used"),
            F.count_if(days_unused > idle_days).alias("idle"),
            F.count_if(days_unused <= idle_days).alias("active"),
        )
    )


def overlapping_bike_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips that overlap any earlier trip on the same bike. Duplicate trips are counted once."""
    order_by = ["start_time", "end_time"]
    trips = _with_previous_max(
        load_silver(spark, source), order_by, F.col("end_time"), "busy_until"
    )
    overlap = minutes_between(F.col("start_time"), F.least("end_time", "busy_until"))
    return trips.filter(F.col("start_time") < F.col("busy_until")).withColumn(
        "overlap_minutes", overlap
    )


def bike_relocations(spark: SparkSession, source: Source) -> DataFrame:
    """Find relocations, where a trip's start station differs from the end station of the bike's previous trip."""
    order_by = ["start_time", "end_time", "station_start_id", "station_end_id"]
    # The maximum sort key over the preceding rows identifies the previous trip.
    trips = _with_previous_max(
        load_silver(spark, source), order_by, F.struct(*order_by), "previous"
    )
    transitions = trips.select(
        "bike_id",
        F.col("start_time").alias("taken_at"),
        F.col("previous.end_time").alias("left_at"),
        F.col("previous.station_end_id").alias("from_station_id"),
        F.col("station_start_id").alias("to_station_id"),
    )
    return transitions.filter(
        "from_station_id != to_station_id AND left_at <= taken_at"
    )


def maintenance_by_bike_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fault report count, total cost and most frequent issue for each bike type.

    An issue is the description up to its first colon, lowercased and trimmed. Ties are broken lexicographically.
    """
    silver = load_silver(spark, source)
    bike_types = _bike_types(silver)
    fleet = (
        bike_types.join(
            count_by_group(silver.trips, ["bike_id"], "trips"), "bike_id", "left"
        )
        .groupBy("bike_type")
        .agg(F.count("*").alias("bikes"), F.sum("trips").alias("trips"))
    )
    issues = (
        lookup_join(_fault_reports(silver), bike_types, ["bike_id"])
        .groupBy("bike_type", "issue")
        .agg(F.count("*").alias("reports"), F.sum("cost_eur").alias("cost"))
    )
    issue_sort_key = F.when(
        F.col("issue").isNotNull(), F.struct(-F.col("reports"), "issue")
    )
    report_count = F.zeroifnull(F.sum("reports"))
    trip_count = F.zeroifnull(F.sum("trips"))
    return (
        union_all([fleet, issues])
        .groupBy("bike_type")
        .agg(
            F.sum("bikes").alias("bikes"),
            report_count.alias("reports"),
            trip_count.alias("trips"),
            F.zeroifnull(F.sum("cost")).cast("decimal(22,2)").alias("total_cost_eur"),
            F.try_divide(1000 * report_count, trip_count).alias(
                "reports_per_1000_trips"
            ),
            F.min(issue_sort_key)["issue"].alias("top_issue"),
        )
    )


def faults_by_bike_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return fault report counts, affected bikes and total cost by bike type, status and issue.

    A bike with two statuses is counted under both. A type and status with no reports gets one row with a null issue.
    """
    silver = load_silver(spark, source)
    group_cols = ["bike_type", "status"]
    bike_faults = (
        _fault_reports(silver)
        .groupBy("bike_id", "issue")
        .agg(F.count("*").alias("n"), F.sum("cost_eur").alias("cost"))
    )
    fleet = silver.bikes.select("bike_id", *group_cols).distinct()
    totals = [
        F.count_if(F.col("n").isNull()).alias("listed"),
        F.zeroifnull(F.sum("n")).alias("reports"),
        F.count("n").alias("bikes_affected"),
        F.zeroifnull(F.sum("cost")).cast("decimal(22,2)").alias("total_cost_eur"),
    ]
    group_window = Window.partitionBy(*group_cols)
    return (
        union_all([fleet.join(bike_faults, "bike_id"), fleet])
        .groupBy(*group_cols, "issue")
        .agg(*totals)
        .withColumns(
            {
                "bikes": F.sum("listed").over(group_window),
                "all_reports": F.sum("reports").over(group_window),
            }
        )
        .filter((F.col("reports") > 0) | (F.col("all_reports") == 0))
        .select(
            *group_cols, "issue", "bikes", "reports", "bikes_affected", "total_cost_eur"
        )
        .withColumn("affected_share", F.col("bikes_affected") / F.col("bikes"))
    )


def usage_between_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bike's usage per maintenance interval, ``(previous_date, maintenance_date]``.

    Trips and reports are pre-aggregated to one row per bike and day, so the size of each sorted window
    partition is bounded by the number of days.
    """
    silver = load_silver(spark, source)
    trips = silver.trips.select(
        "bike_id", date_of("start_time").alias("day"), "duration_minutes"
    )
    faults = silver.maintenance.select(
        "bike_id", F.col("maintenance_date").alias("day"), F.lit(1).alias("report")
    )
    bike_days = (
        union_all([trips, faults])
        .transform(require_not_null, ["bike_id", "day"])
        .transform(
            shuffle_once_if_even,
            ["bike_id"],
            union_all([_bike_profile(silver), faults]),
        )
        .groupBy("bike_id", "day")
        .agg(
            F.count("report").alias("reports"),
            F.count("duration_minutes").alias("trips"),
            F.sum("duration_minutes").alias("minutes"),
        )
    )
    lookahead_window = Window.partitionBy("bike_id").orderBy(F.desc("day"))
    return (
        bike_days.withColumn(
            "maintenance_date",
            F.min(F.when(F.col("reports") > 0, F.col("day"))).over(lookahead_window),
        )
        .filter(F.col("maintenance_date").isNotNull())
        .groupBy("bike_id", "maintenance_date")
        .agg(
            F.sum("reports").alias("reports"),
            F.lag("maintenance_date")
            .over(Window.partitionBy("bike_id").orderBy("maintenance_date"))
            .alias("previous_date"),
            F.sum("trips").alias("trips"),
            F.zeroifnull(F.sum("minutes")).alias("minutes_used"),
        )
    )


def _bike_types(silver: Silver) -> DataFrame:
    return silver.bikes.select("bike_id", "bike_type").distinct()


def _bike_profile(silver: Silver) -> DataFrame:
    return require_not_null(silver.trip_profile, ["bike_id"])


def _with_previous_max(
    silver: Silver, order_by: list[str], value: Column, output_col: str
) -> DataFrame:
    """Return each bike's distinct trips with the maximum ``value`` over its preceding trips."""
    trips = require_not_null(silver.trips, ["bike_id"]).select("bike_id", *order_by)
    hour = time_slot(F.col("start_time"), timedelta(hours=1))
    profile = _bike_profile(silver)
    return with_preceding_max(
        trips,
        value,
        output_col,
        keys=["bike_id"],
        order_by=order_by,
        chunk=hour,
        profile=profile,
    )


def _fault_reports(silver: Silver) -> DataFrame:
    issue = F.nullif(
        F.lower(F.trim(F.substring_index("issue_description", ":", 1))), F.lit("")
    )
    return silver.maintenance.select("bike_id", issue.alias("issue"), "cost_eur")
