"""Checkpoint the steps of a long-running job so that an interrupted run can resume after its last completed step."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.sources import files


class CheckpointStore:
    """A folder of step checkpoints, all computed from the same version of the files at the ``inputs`` paths.

    Each attempt at a step writes to its own folder and is committed only once the step's manifest references it.
    Nothing is overwritten or deleted, so partial writes are never read. ``rows`` holds each step's row count.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Iterable[str]):
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, int] = {}
        self._inputs = []
        for path in inputs:
            files.require_disjoint_paths(spark, path, folder)
            self._inputs.append(_fingerprint(spark, path))

    def step(
        self, name: str, compute: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Return a step's checkpointed result, first calling ``compute(*args)`` if no checkpoint exists."""
        manifest_path = files.join_path(
            self.folder, f"{files.validate_path_segment(name)}.json"
        )
        if not files.exists(self.spark, manifest_path):
            result_df = compute(*args)
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            result_df.write.parquet(files.join_path(self.folder, attempt_dir))
            new_manifest = {
                "inputs": self._inputs,
                "data": attempt_dir,
                "schema": result_df.schema.jsonValue(),
            }
            files.publish_text(self.spark, manifest_path, json.dumps(new_manifest))

        manifest = json.loads(files.read_text(self.spark, manifest_path))
        if manifest["inputs"] != self._inputs:
            raise ValueError(
                f"{self.folder} holds the work on other input files; choose a new folder"
            )
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        checkpoint_df = reader.parquet(files.join_path(self.folder, manifest["data"]))
        self.rows[name] = checkpoint_df.count()
        return checkpoint_df


def _fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the files under a path, without opening them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
