"""Measure and mitigate re-identification risk from the area and spending quasi-identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.numeric import finite_or_null, floor_to_multiple
from spokehouse.operators.joins import lookup_join
from spokehouse.privacy.protect import with_generalized_area
from spokehouse.sources.raw import read_raw
from spokehouse.sources.scratch import materialize

QUASI_IDENTIFIERS = ["ville_generalisee", "amount_band"]


def reidentification_risk(
    spark: SparkSession, raw_dir: str, min_customers: int = 5, band_eur: int = 10
) -> DataFrame:
    """Flag combinations of area and spending band with fewer than ``min_customers`` distinct customers."""
    return (
        _load_banded_purchases(spark, raw_dir, band_eur)
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("id_client").alias("customers"),
        )
        .withColumn("at_risk", F.col("customers") < min_customers)
    )


def anonymous_purchases(
    spark: SparkSession, raw_dir: str, min_customers: int = 5, band_eur: int = 10
) -> DataFrame:
    """Return every purchase without ids, suppressing quasi-identifiers that violate k-anonymity.

    The spending band is suppressed in groups with fewer than ``min_customers`` customers. If the
    suppressed rows of an area still have too few customers, their area is suppressed too.
    ``withheld`` records which values were suppressed.
    """
    purchases = _load_banded_purchases(spark, raw_dir, band_eur).withColumn(
        "withheld", F.lit("none")
    )
    output_columns = [*QUASI_IDENTIFIERS, "withheld"]
    for quasi_identifier, label in (
        ("amount_band", "amount"),
        ("ville_generalisee", "amount_and_area"),
    ):
        with_group_key = purchases.withColumn("group", F.struct(*output_columns))
        group_flags = with_group_key.groupBy("group").agg(
            (F.count_distinct("id_client") >= min_customers).alias("is_safe")
        )
        is_safe = F.col("is_safe")
        purchases = (
            lookup_join(with_group_key, materialize(group_flags), ["group"])
            .withColumn(quasi_identifier, F.when(is_safe, F.col(quasi_identifier)))
            .withColumn("withheld", F.when(is_safe, F.col("withheld")).otherwise(label))
            .drop("group", "is_safe")
        )
    return purchases.select(*output_columns)


def _load_banded_purchases(
    spark: SparkSession, raw_dir: str, band_eur: int
) -> DataFrame:
    amount_band = floor_to_multiple(finite_or_null(F.col("montant_achat")), band_eur)
    customers = with_generalized_area(read_raw(spark, raw_dir, "customer_records"))
    return customers.select(
        "id_client", "ville_generalisee", amount_band.alias("amount_band")
    )
