"""Bike failure risk prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of
from spokehouse.models.fitting import DEFAULT_CUTOFF, fit_logistic
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.sources.scratch import materialize

# Number of pseudo-observations used to smooth each bike type's repair rate towards 0.5.
TYPE_PRIOR_EXAMPLES = 20


def bike_failure_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each bike has a fault reported in the ``horizon_days`` from ``cutoff``.

    History is bucketed into periods of one horizon. A logistic regression predicts faults in each period from
    bike type, age, and prior usage and faults. Bike status is excluded to avoid target leakage.
    """
    periods = materialize(
        _build_bike_periods(load_silver(spark, source), cutoff, horizon_days)
    )
    is_train = F.col("period") < 0
    repair_rate = (F.count_if("needs_repair") + TYPE_PRIOR_EXAMPLES / 2) / (
        F.count("*") + TYPE_PRIOR_EXAMPLES
    )
    type_rates = (
        periods.filter(is_train)
        .groupBy("bike_type")
        .agg(repair_rate.alias("type_rate"))
    )
    periods = lookup_join(periods, type_rates, ["bike_type"], "left").fillna(
        0.5, ["type_rate"]
    )

    active_periods = F.col("earlier_periods") + 1
    features = [
        F.col("type_rate"),
        F.asinh(F.zeroifnull("age_days") / 365),
        F.col("age_days").isNull(),
        (F.col("age_days") <= -horizon_days).eqNullSafe(True),
        F.log1p("last_period_trips"),
        F.log1p(F.col("earlier_trips") / active_periods),
        F.log1p(F.col("earlier_faults") / active_periods),
        F.col("earlier_trips") == 0,
        F.col("is_oldest"),
    ]
    risk = fit_logistic(periods.filter(is_train), features, F.col("needs_repair"))
    return periods.filter(~is_train).select(
        "bike_id", "needs_repair", risk.alias("risk")
    )


def _build_bike_periods(silver: Silver, cutoff: date, horizon_days: int) -> DataFrame:
    """Build lagged features and a label for every bike in each period with data. Period 0 starts at the cutoff."""
    trips = silver.trips.select(
        "bike_id", date_of("start_time").alias("day"), F.lit(1).alias("trip")
    )
    faults = silver.maintenance.select(
        "bike_id", F.col("maintenance_date").alias("day"), F.lit(1).alias("fault")
    )
    events = union_all([trips, faults]).withColumn(
        "period", F.floor(F.datediff("day", F.lit(cutoff)) / horizon_days)
    )
    bikes = silver.bikes.groupBy("bike_id").agg(
        F.coalesce(F.min("bike_type"), F.lit("")).alias("bike_type"),
        F.min("commissioning_date").alias("commissioned"),
    )
    counts = [F.count(name).alias(f"{name}s") for name in ("trip", "fault")]
    history = materialize(
        events.filter(F.col("period") <= 0).groupBy("bike_id", "period").agg(*counts)
    )
    period_ids = sorted(
        {0, *(period for (period,) in history.select("period").distinct().collect())}
    )
    period_spine = bikes.select("bike_id", F.explode(F.lit(period_ids)).alias("period"))

    bike_window = Window.partitionBy("bike_id").orderBy("period")
    preceding_window = bike_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_all([history, period_spine])
        .groupBy("bike_id", "period")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("trips", "faults")))
        .join(bikes, "bike_id")
        .select(
            "bike_id",
            "bike_type",
            "period",
            (F.col("faults") > 0).alias("needs_repair"),
            (
                F.datediff(F.lit(cutoff), "commissioned")
                + F.col("period") * horizon_days
            ).alias("age_days"),
            F.zeroifnull(F.sum("trips").over(bike_window.rangeBetween(-1, -1))).alias(
                "last_period_trips"
            ),
            F.zeroifnull(F.sum("trips").over(preceding_window)).alias("earlier_trips"),
            F.zeroifnull(F.sum("faults").over(preceding_window)).alias(
                "earlier_faults"
            ),
            F.count_if(F.col("trips") > 0)
            .over(preceding_window)
            .alias("earlier_periods"),
            (F.col("period") == period_ids[0]).alias("is_oldest"),
        )
    )
