"""Registry of the report jobs exposed by the CLI, grouped by the most refined layer they can read."""

from __future__ import annotations

from spokehouse.analytics import (
    availability,
    cities,
    demand,
    estimates,
    fleet,
    network,
    profitability,
    riders,
    stations,
)
from spokehouse.models import behaviour, durations, failures, forecasts
from spokehouse.plans import access, dashboard, loads, star
from spokehouse.privacy import anonymity, insights, release
from spokehouse.quality import anomalies, keys, profile, quarantine, reconciliation
from spokehouse.sources import exports

GOLD_REPORTS = (
    dashboard.rentals_per_day,
    dashboard.top_cities,
    dashboard.avg_duration_by_city,
    dashboard.gold_preview,
    access.role_visibility_audit,
)

SILVER_REPORTS = (
    star.enrich_rentals,
    fleet.most_used_bikes,
    fleet.fleet_status_usage,
    fleet.overlapping_bike_trips,
    fleet.bike_relocations,
    fleet.maintenance_by_bike_type,
    fleet.faults_by_bike_status,
    fleet.usage_between_repairs,
    availability.station_bike_type_mix,
    availability.station_bike_availability,
    stations.station_use_against_capacity,
    stations.station_flows,
    stations.station_daily_imbalance,
    network.station_importance,
    network.station_communities,
    cities.city_riding_habits,
    cities.city_peak_bikes_in_use,
    cities.regional_activity_rollup,
    profitability.city_profitability,
    riders.subscription_popularity,
    riders.subscriptions_by_area,
    riders.rider_age_preferences,
    riders.rider_cohort_retention,
    riders.device_mix,
    riders.trip_device_attribution,
    demand.city_daily_demand,
    demand.weather_impact,
    demand.campaign_impact,
    demand.year_over_year_trend,
    estimates.approx_unique_riders,
    estimates.approx_duration_percentiles,
    estimates.approx_frequent_routes,
    forecasts.weather_demand_regression,
    forecasts.market_growth_projection,
    forecasts.demand_forecast,
    behaviour.rider_segments,
    behaviour.rider_churn_risk,
    failures.bike_failure_risk,
    durations.trip_duration_model,
    reconciliation.forecast_gaps,
    release.protect_user_accounts,
)

RAW_REPORTS = (
    loads.table_census,
    profile.column_profile,
    profile.personal_data_scan,
    anomalies.anomaly_report,
    keys.duplicate_key_audit,
    keys.orphan_reference_audit,
    quarantine.rental_quarantine,
    reconciliation.gold_reconciliation,
    reconciliation.station_id_aliases,
    network.station_site_clusters,
    exports.storage_report,
    anonymity.reidentification_risk,
    anonymity.anonymous_purchases,
    insights.spend_by_area,
    insights.match_customers_to_riders,
    insights.customer_identity_clusters,
)

REPORTS = {job.__name__: job for job in (*GOLD_REPORTS, *SILVER_REPORTS, *RAW_REPORTS)}
