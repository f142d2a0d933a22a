"""Regression analysis and forecasting of trip demand."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.demand import city_daily_demand
from spokehouse.analytics.trips import daily_history
from spokehouse.functions.numeric import finite_or_null
from spokehouse.functions.temporal import month_of
from spokehouse.models.fitting import DEFAULT_CUTOFF, fit_poisson
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.regression import fit_least_squares
from spokehouse.plans.silver import Source, load_silver
from spokehouse.sources.scratch import materialize

# Maps each regressor in the weather model to the output column for its coefficient.
EFFECTS = {
    "mean_temperature": "per_degree",
    "mean_precipitation": "per_millimetre",
    "is_weekend": "weekend_effect",
    "in_campaign": "campaign_effect",
}

DAYS_PER_YEAR = 365.25


def weather_demand_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress each city's daily trips on temperature, precipitation, weekends and campaigns.

    Uses all days that have a weather forecast. The coefficients are null if there is no unique solution.
    """
    demand = city_daily_demand(spark, source).filter(
        F.col("mean_temperature").isNotNull()
    )
    coefficients = [
        F.col("slopes")[index].alias(name)
        for index, name in enumerate(EFFECTS.values())
    ]
    models = fit_least_squares(demand, ["city_id"], list(EFFECTS), "trips").filter(
        F.col("target_mean") > 0
    )
    return models.select(
        "city_id",
        F.col("row_count").alias("days"),
        "intercept",
        *coefficients,
        "r_squared",
    )


def market_growth_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project trips for the 12 months after the last trip, using a linear daily trend and monthly fixed effects.

    The least-squares slope pools the variation within each calendar month, so the fit needs only 12 rows
    of aggregates. Calendar months with no history get a null projection.
    """
    epoch_day = F.unix_date("day")
    monthly_stats = (
        daily_history(load_silver(spark, source))
        .groupBy(F.month("day").alias("month"))
        .agg(
            F.max("day").alias("last_day"),
            F.avg(epoch_day).alias("mean_day"),
            F.avg("trips").alias("mean_trips"),
            F.regr_sxx("trips", epoch_day).alias("sxx"),
            F.regr_sxy("trips", epoch_day).alias("sxy"),
        )
    )
    global_window = Window.partitionBy()
    calendar = (
        spark.range(1, 13, numPartitions=1)
        .select(F.col("id").cast("int").alias("month"))
        .join(monthly_stats, "month", "left")
        .withColumn(
            "daily_slope",
            F.try_divide(
                F.sum("sxy").over(global_window), F.sum("sxx").over(global_window)
            ),
        )
        .withColumn("last_day", F.max("last_day").over(global_window))
        .filter(F.col("last_day").isNotNull())
    )
    month_start = F.add_months(
        month_of("last_day"),
        F.pmod(F.col("month") - F.month("last_day") - 1, F.lit(12)) + 1,
    )
    days_in_month = F.dayofmonth(F.last_day(month_start))
    month_midpoint = F.unix_date(month_start) + (days_in_month - 1) / 2
    daily_trips = F.col("mean_trips") + F.col("daily_slope") * (
        month_midpoint - F.col("mean_day")
    )
    return calendar.select(
        month_start.alias("projected_month"),
        "daily_slope",
        (days_in_month * daily_trips).alias("projected_trips"),
    )


def demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each city's daily trips on or after ``cutoff`` using calendar, weather and campaign features.

    A pooled Poisson regression scales each city's mean daily trips before the cutoff, so small cities
    benefit from the data of larger ones. Cities with no trips before the cutoff get a forecast of 0.
    """
    demand = materialize(city_daily_demand(spark, source))
    is_train = F.col("rental_date") < F.lit(cutoff)
    baselines = (
        demand.filter(is_train).groupBy("city_id").agg(F.avg("trips").alias("level"))
    )
    demand = lookup_join(demand, baselines, ["city_id"], "left").fillna(0, ["level"])
    multiplier = fit_poisson(
        demand.filter(is_train),
        _day_features(cutoff),
        F.col("trips"),
        exposure=F.col("level"),
    )
    return demand.filter(~is_train).select(
        "city_id",
        "rental_date",
        "trips",
        (F.col("level") * multiplier).alias("predicted_trips"),
    )


def _day_features(cutoff: date) -> list[Column]:
    """Build the daily feature columns. Seasonal terms act as a proxy for weather when the forecast is missing.

    Continuous features are asinh-transformed so that outliers cannot dominate the fit.
    """
    no_forecast = F.col("mean_temperature").isNull().cast("double")
    temperature = 3 * F.asinh(
        F.zeroifnull(finite_or_null(F.col("mean_temperature"))) / 30
    )
    rain = F.asinh(F.zeroifnull(finite_or_null(F.col("mean_precipitation"))))
    angle = 2 * math.pi * F.dayofyear("rental_date") / DAYS_PER_YEAR
    fourier_terms = [F.sin(angle), F.cos(angle)]
    trend = 5 * F.asinh(F.datediff("rental_date", F.lit(cutoff)) / DAYS_PER_YEAR / 5)
    weather_features = [
        temperature,
        temperature * temperature,
        rain,
        F.sqrt(F.abs(rain)),
        no_forecast,
    ]
    calendar_features = [
        F.col("is_weekend"),
        F.col("in_campaign"),
        trend,
        *fourier_terms,
    ]
    return [
        *weather_features,
        *calendar_features,
        *(no_forecast * term for term in fourier_terms),
    ]
