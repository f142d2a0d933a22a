"""Intermediate results on shared cluster storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a private temp directory for local sessions. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="spokehouse-", ignore_cleanup_errors=True)


class ScratchDir:
    """A new, uniquely named directory under the shared checkpoint directory.

    It is deleted at the end of a ``with`` block, by :meth:`discard`, or when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"spokehouse_{uuid.uuid4().hex}"
        self._file_system, self._location = files.resolve_hadoop_path(
            spark, files.join_path(get_checkpoint_dir(spark), self.name)
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path = self._location.toString()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and read it back."""
        path = files.join_path(self.path, uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. DataFrames stored in it can no longer be read."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse, truncating its lineage and providing size statistics."""
    return ScratchDir(df.sparkSession).store(df)


def get_output_or_scratch_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a scratch directory that lasts until the application exits."""
    return ScratchDir(spark).path if out_dir is None else out_dir
