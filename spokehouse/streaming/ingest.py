"""Append-only streaming tables that clean, deduplicate or pseudonymize rows on ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.crypto import Key, require_key
from spokehouse.plans.silver import (
    TRIP_SCHEMA,
    clean_rentals,
    is_valid_trip,
    with_trip_times,
)
from spokehouse.privacy.views import marketing_view
from spokehouse.sources.deliveries import DeliveryLog
from spokehouse.sources.raw import RAW_SCHEMAS
from spokehouse.streaming.live import LiveTable, is_first_occurrence, with_batch_time


class LiveTrips(LiveTable):
    """Silver trips table. Rentals that fail validation are written unchanged to a separate rejects table."""

    def writers(self, rentals: DataFrame) -> dict[str, DataStreamWriter]:
        rejects = (
            with_trip_times(rentals).filter(~is_valid_trip()).select(*rentals.columns)
        )
        return {
            "trips": self._append_files(clean_rentals(rentals), "trips"),
            "rejects": self._append_files(rejects, "rejects"),
        }

    def read(self) -> DataFrame:
        return self._read_files("trips", TRIP_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return the rentals that failed trip validation."""
        return self._read_files("rejects", RAW_SCHEMAS["bike_rentals"])


class LiveDistinctRentals(LiveTable):
    """Deduplicated rental messages, each emitted on its first occurrence.

    Duplicates are dropped no matter how late they arrive, so the state holds one entry per distinct message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = DeliveryLog(spark, self.path("rentals"), RAW_SCHEMAS["bike_rentals"])

    def writers(self, rentals: DataFrame) -> dict[str, DataStreamWriter]:
        flagged_df = (
            with_batch_time(rentals)
            .groupBy(*rentals.columns)
            .agg(is_first_occurrence().alias("is_first"))
        )
        return {
            "rentals": flagged_df.writeStream.outputMode("update").foreachBatch(
                self._append
            )
        }

    def read(self) -> DataFrame:
        return self.log.read().drop("delivery")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.log.add(batch_id, batch_df.filter("is_first").drop("is_first")):
            # The batch was already written before a crash, but Spark only commits state if it is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()


class LiveMarketingView(LiveTable):
    """Marketing view of customer records. Neither the table nor its checkpoint stores plaintext PII or the key."""

    FEEDS = ("customer_records",)

    def __init__(self, spark: SparkSession, folder: str, key: Key):
        super().__init__(spark, folder)
        self._key = require_key(key)

    def writers(self, customers: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "view": self._append_files(marketing_view(customers, self._key), "view")
        }

    def read(self) -> DataFrame:
        return self._read_files(
            "view",
            "id_client_pseudo string, montant_achat double, ville_generalisee string",
        )
