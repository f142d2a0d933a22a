"""Profitability by city and region. There is no payment data, so revenue is modelled from subscription plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.temporal import month_of
from spokehouse.operators.cleaning import dedupe_by_key
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.sources.scratch import materialize

# Billing period in months per plan, defaulting to 1. 0 means billed per trip: kiosks sell day tickets
# under one shared account, so those trips cannot be attributed to individual buyers.
MONTHS_PER_PAYMENT = {
    "Journée": 0,
    "Annuel": 12,
    "Entreprise": 12,
    "Étudiant": 12,
    "Senior": 12,
}

AMOUNT_COLUMNS = ["revenue_eur", "maintenance_eur", "marketing_eur"]


def city_profitability(
    spark: SparkSession,
    source: Source,
    months_per_payment: Mapping[str, int] = MONTHS_PER_PAYMENT,
    underuse: float = 0.75,
) -> DataFrame:
    """Rank cities and regions by margin within each ``grain``, and flag those that need advertising.

    Each trip is counted once, in the city of its start station. A rider pays their plan's price once for
    each billing period (calendar month or year) in which they ride. That payment, each bike's repair costs,
    and the budgets of campaigns starting in each month are allocated to cities in proportion to the
    matching trips. Any costs without matching trips are reported in an extra row with grain
    ``unallocated``. An area needs advertising if its trips per dock are below ``underuse`` times the
    network average.
    """
    silver = load_silver(spark, source)
    stations = dedupe_by_key(
        silver.stations.dropna(subset="station_id"),
        ["station_id"],
        ["city_id", "station_name"],
    )
    origins = stations.select(F.col("station_id").alias("station_start_id"), "city_id")
    trips_with_city = lookup_join(
        silver.trips, origins, ["station_start_id"], profile=silver.trip_profile
    )
    trips_by_rider, trips_by_bike = _trip_counts(trips_with_city)
    trips_by_month = trips_by_rider.groupBy("city_id", "month").agg(
        F.sum("trips").alias("trips")
    )

    repair_costs = silver.maintenance.groupBy("bike_id").agg(
        F.sum("cost_eur").alias("amount")
    )
    campaigns = silver.campaigns.distinct()
    budgets = campaigns.groupBy(month_of("start_date").alias("month")).agg(
        F.sum("budget_eur").alias("amount")
    )
    ledger = union_all(
        [
            stations.select("city_id", F.greatest("capacity", F.lit(0)).alias("docks")),
            trips_by_month.select("city_id", "trips"),
            _revenue(trips_by_rider, silver, months_per_payment),
            _allocate_by_trip_share(
                repair_costs, trips_by_bike, "bike_id", "maintenance_eur"
            ),
            _allocate_by_trip_share(budgets, trips_by_month, "month", "marketing_eur"),
        ]
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("docks", "trips", *AMOUNT_COLUMNS)
    ]
    cities = dedupe_by_key(
        silver.cities, ["city_id"], [F.asc_nulls_last("city_name"), "region"]
    )
    area_cols = ["region", "city_id", "city_name"]
    area_totals = (
        ledger.groupBy("city_id")
        .agg(*totals)
        .join(cities, "city_id")
        .groupingSets([area_cols, ["region"]], *area_cols)
        .agg(
            F.when(F.grouping("city_id") == 0, "city")
            .otherwise("region")
            .alias("grain"),
            *totals,
        )
    )
    unmatched_costs = [
        repair_costs.join(trips_by_bike, "bike_id", "left_anti").select(
            F.col("amount").alias("maintenance_eur")
        ),
        budgets.join(trips_by_month, "month", "left_anti").select(
            F.col("amount").alias("marketing_eur")
        ),
    ]
    unallocated = (
        union_all([ledger.limit(0), *unmatched_costs])
        .groupBy(F.lit("unallocated").alias("grain"))
        .agg(*totals)
    )
    return _with_profitability_metrics(
        union_all([area_totals, unallocated]).select(
            "grain", *area_cols, "docks", "trips", *AMOUNT_COLUMNS
        ),
        underuse,
    )


def _trip_counts(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count each city's trips per rider and month, and per bike, in one scan."""
    rider_keys = ["city_id", "month", "user_id"]
    bike_keys = ["city_id", "bike_id"]
    counts = materialize(
        trips.withColumn("month", month_of("start_time"))
        .groupingSets([rider_keys, bike_keys], *rider_keys, "bike_id")
        .agg(F.count("*").alias("trips"))
    )
    return counts.filter(F.col("month").isNotNull()), counts.filter(
        F.col("bike_id").isNotNull()
    )


def _revenue(
    trips_by_rider: DataFrame, silver: Silver, months_per_payment: Mapping[str, int]
) -> DataFrame:
    billing_months = F.lit(1)
    for plan, num_months in months_per_payment.items():
        billing_months = F.when(F.col("sub_type") == plan, num_months).otherwise(
            billing_months
        )
    cheapest_plans = dedupe_by_key(
        silver.subscriptions, ["sub_id"], [F.asc_nulls_last("price_eur"), "sub_type"]
    )
    prices = cheapest_plans.select(
        "sub_id",
        F.col("price_eur").cast("double").alias("price"),
        billing_months.alias("months"),
    )
    accounts = lookup_join(
        silver.users.groupBy("user_id").agg(F.min("sub_id").alias("sub_id")),
        prices,
        ["sub_id"],
    )
    billing_period = F.floor(
        F.try_divide(F.year("month") * 12 + F.month("month") - 1, "months")
    )
    billable_units = F.when(F.col("months") == 0, F.col("trips")).otherwise(
        _trip_share("user_id", "billing_period")
    )
    billed_trips = trips_by_rider.join(accounts, "user_id").withColumn(
        "billing_period", billing_period
    )
    return billed_trips.select(
        "city_id", (F.col("price") * billable_units).alias("revenue_eur")
    )


def _allocate_by_trip_share(
    amounts: DataFrame, trip_counts: DataFrame, key: str, output_col: str
) -> DataFrame:
    return trip_counts.join(amounts, key).select(
        "city_id", (F.col("amount") * _trip_share(key)).alias(output_col)
    )


def _trip_share(*keys: str) -> Column:
    """Return each row's share of trips within ``keys``. A window partition has at most one row per city and month."""
    return F.col("trips") / F.sum("trips").over(Window.partitionBy(*keys))


def _with_profitability_metrics(area_totals: DataFrame, underuse: float) -> DataFrame:
    grain_window = Window.partitionBy("grain")
    network_trips_per_dock = F.try_divide(
        F.sum("trips").over(grain_window), F.sum("docks").over(grain_window)
    )
    return (
        area_totals.withColumn(
            "margin_eur",
            F.col("revenue_eur") - F.col("maintenance_eur") - F.col("marketing_eur"),
        )
        .withColumn("margin_per_trip_eur", F.try_divide("margin_eur", "trips"))
        .withColumn(
            "margin_rank",
            F.rank().over(grain_window.orderBy(F.round("margin_eur", 2).desc())),
        )
        .withColumn(
            "per_trip_rank",
            F.rank().over(
                grain_window.orderBy(F.round("margin_per_trip_eur", 4).desc())
            ),
        )
        .withColumn("trips_per_dock", F.try_divide("trips", "docks"))
        .withColumn(
            "needs_advertising",
            (F.col("trips_per_dock") < underuse * network_trips_per_dock).eqNullSafe(
                True
            ),
        )
    )
