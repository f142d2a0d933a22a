"""Customer analytics whose results contain no names, addresses, emails or phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.crypto import Key, hmac_sha256
from spokehouse.functions.numeric import finite_or_null
from spokehouse.functions.text import comparable_email, comparable_phone
from spokehouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from spokehouse.operators.frames import count_by_group, with_columns_once
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.silver import load_silver
from spokehouse.privacy.views import marketing_view
from spokehouse.sources.raw import read_raw


def spend_by_area(spark: SparkSession, raw_dir: str, key: Key) -> DataFrame:
    """Return purchase totals per generalised area, using only the marketing view."""
    amount = finite_or_null(F.col("montant_achat"))
    return (
        marketing_view(read_raw(spark, raw_dir, "customer_records"), key)
        .groupBy("ville_generalisee")
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("id_client_pseudo").alias("customers"),
            F.sum(amount).alias("total_amount"),
            F.avg(amount).alias("mean_amount"),
        )
    )


def match_customers_to_riders(spark: SparkSession, raw_dir: str, key: Key) -> DataFrame:
    """Join purchase totals to trip totals on hashed email.

    Emails are hashed before any shuffle, and each side is aggregated to one row per hash before the
    join, so a widely shared address causes no join skew or fan-out.
    """
    silver = load_silver(spark, raw_dir)

    def key_by_email_hash(df: DataFrame) -> DataFrame:
        hashed = with_columns_once(
            df, {"email_hash": hmac_sha256(comparable_email(F.col("email")), key)}
        )
        return hashed.filter(F.col("email_hash").isNotNull())

    purchase_totals = (
        key_by_email_hash(read_raw(spark, raw_dir, "customer_records"))
        .groupBy("email_hash")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("montant_achat").alias("total_amount"),
        )
    )
    trip_totals = (
        key_by_email_hash(silver.users)
        .select("email_hash", "user_id")
        .distinct()
        .transform(
            lookup_join,
            count_by_group(silver.trips, ["user_id"], "trips"),
            ["user_id"],
            "left",
        )
        .groupBy("email_hash")
        .agg(
            F.count("*").alias("accounts"), F.zeroifnull(F.sum("trips")).alias("trips")
        )
    )
    return purchase_totals.join(trip_totals, "email_hash")


def customer_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster customer ids linked by a shared email or phone number, directly or transitively."""
    customers = read_raw(spark, raw_dir, "customer_records").filter(
        F.col("id_client").isNotNull()
    )
    # Emails contain an @ and phone numbers do not, so they can share a column without collisions.
    contacts = F.array(
        comparable_email(F.col("email")), comparable_phone(F.col("telephone"))
    )
    customer_contacts = customers.select(
        F.col("id_client").alias("node"), F.explode(contacts).alias("value")
    )
    clusters = connected_components(
        customers.select(F.col("id_client").alias("node")),
        build_shared_value_edges(customer_contacts),
    )
    return clusters.toDF("id_client", "cluster_id", "cluster_size")
