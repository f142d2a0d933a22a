"""An append-only Parquet table to which each numbered delivery is added exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.frames import create_empty_df
from spokehouse.sources import files


class DeliveryLog:
    """A table under ``path``, partitioned by delivery. A delivery is visible only once it is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, delivery int"
        self.partition_by = list(partition_by)

    def holds(self, delivery_id: int) -> bool:
        """Return whether a delivery has been committed."""
        return files.exists(self.spark, self._marker(delivery_id))

    def add(self, delivery_id: int, df: DataFrame) -> bool:
        """Commit a delivery, overwriting any partial write. Return False without writing if already committed."""
        if self.holds(delivery_id):
            return False
        files.require_safe_overwrite(self.spark, self._folder(delivery_id))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by).parquet(self._folder(delivery_id))
        files.publish_text(self.spark, self._marker(delivery_id), "")
        return True

    def read(self) -> DataFrame:
        """Return the rows of all committed deliveries, with their ``delivery`` number."""
        markers = files.list_dir(self.spark, files.join_path(self.path, "_complete"))
        paths = [self._folder(int(name)) for name in markers if name.isdigit()]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _folder(self, delivery_id: int) -> str:
        return files.join_path(self.path, f"delivery={delivery_id}")

    def _marker(self, delivery_id: int) -> str:
        if delivery_id < 0:
            raise ValueError("delivery numbers start at 0")
        return files.join_path(self.path, "_complete", f"{delivery_id:d}")
