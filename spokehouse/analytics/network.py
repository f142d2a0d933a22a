"""Graph analytics on the station network: site clustering, PageRank and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics.trips import ROUTE_KEYS, route_counts
from spokehouse.functions.geo import is_on_earth
from spokehouse.operators.cleaning import dedupe_by_key, drop_orphans, parse_numeric
from spokehouse.operators.communities import detect_communities
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.proximity import build_proximity_edges
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.sources.raw import read_raw
from spokehouse.sources.scratch import materialize


def station_site_clusters(
    spark: SparkSession, raw_dir: str, metres: float = 50
) -> DataFrame:
    """Cluster station IDs into sites using connected components, linking stations at most ``metres`` apart.

    Reads the raw stations, so it also finds duplicates with spelling variations that Silver deduplication misses.
    """
    positions = (
        parse_numeric(
            read_raw(spark, raw_dir, "bike_stations"), ["latitude", "longitude"]
        )
        .filter(
            F.col("station_id").isNotNull()
            & is_on_earth(F.col("latitude"), F.col("longitude"))
        )
        .select(F.col("station_id").alias("node"), "latitude", "longitude")
    )
    return connected_components(
        positions, build_proximity_edges(positions, metres)
    ).toDF("station_id", "site_id", "site_size")


def station_importance(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Score stations with PageRank weighted by trip count, excluding self-loops (round trips)."""
    routes = route_counts(load_silver(spark, source)).toDF("source", "target", "weight")
    return pagerank(routes.filter(F.col("source") != F.col("target")), iterations).toDF(
        "station_id", "score"
    )


def station_communities(
    spark: SparkSession, source: Source, min_internal_share: float = 0.7
) -> DataFrame:
    """Group Silver stations into zones with mostly internal traffic, using community detection.

    Zones grow until ``min_internal_share`` of the trips between different stations are internal, or
    until growth brings no improvement. Returns one row per station ID. ``zone_id`` is the zone's lowest
    station ID, and a station without such trips forms a singleton zone. ``internal_share`` is the fraction
    of the station's trips that stay in its zone. ``zone_net_inflow`` is the zone's arrivals minus its
    departures, i.e. the number of bikes that rebalancing must remove from it.
    """
    silver = load_silver(spark, source)
    stations = materialize(_deduplicate_stations(silver))
    routes = route_counts(silver).filter(F.col(ROUTE_KEYS[0]) != F.col(ROUTE_KEYS[1]))
    for station_col in ROUTE_KEYS:
        routes = drop_orphans(
            routes, stations.withColumnRenamed("station_id", station_col), station_col
        )
    routes = materialize(routes)
    memberships = materialize(
        detect_communities(routes.toDF("a", "b", "weight"), min_internal_share)
    )

    station_stats = (
        stations.join(_station_traffic(routes, memberships), "station_id", "left")
        .fillna(0, ["trips", "internal_trips", "net_inflow"])
        .withColumn("community", F.coalesce("community", "station_id"))
    )
    zones = station_stats.groupBy("community").agg(
        F.min("station_id").alias("zone_id"),
        F.count("*").alias("zone_size"),
        F.try_divide(F.sum("internal_trips"), F.sum("trips")).alias(
            "zone_internal_share"
        ),
        F.sum("net_inflow").alias("zone_net_inflow"),
    )
    internal_share = F.try_divide("internal_trips", "trips").alias("internal_share")
    stations_with_zones = lookup_join(
        station_stats, zones, ["community"], profile=memberships
    )
    return stations_with_zones.select(
        *stations.columns, "trips", internal_share, *zones.columns[1:]
    )


def _deduplicate_stations(silver: Silver) -> DataFrame:
    city_names = silver.cities.groupBy("city_id").agg(
        F.min("city_name").alias("city_name")
    )
    valid_stations = silver.stations.filter(F.col("station_id").isNotNull())
    deduped = dedupe_by_key(valid_stations, ["station_id"], ["city_id", "station_name"])
    return lookup_join(deduped, city_names, ["city_id"]).select(
        "station_id", "station_name", "city_id", "city_name"
    )


def _station_traffic(routes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each station's community, total inbound and outbound trips, intra-community trips and net inflow."""
    labelled_routes, endpoints = routes, []
    for station_col, direction in zip(ROUTE_KEYS, (-1, 1)):
        labelled_routes = lookup_join(
            labelled_routes,
            memberships.toDF(station_col, f"{station_col}_community"),
            [station_col],
            profile=routes,
        )
        fields = {
            "station_id": F.col(station_col),
            "community": F.col(f"{station_col}_community"),
            "direction": F.lit(direction),
        }
        endpoints.append(
            F.struct(*(value.alias(name) for name, value in fields.items()))
        )
    is_internal = F.col(f"{ROUTE_KEYS[0]}_community") == F.col(
        f"{ROUTE_KEYS[1]}_community"
    )
    return (
        labelled_routes.select(
            F.inline(F.array(*endpoints)), "trips", is_internal.alias("stays_inside")
        )
        .groupBy("station_id", "community")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(F.col("stays_inside"), F.col("trips"))).alias(
                "internal_trips"
            ),
            F.sum(F.col("direction") * F.col("trips")).alias("net_inflow"),
        )
    )
