"""Utilities for any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Entries Spark writes to an output directory: part files, markers, checksums and partition directories.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*|\w+=.*"
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``."""
    return "/".join([folder.rstrip("/"), *segments])


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a safe single path segment, to prevent path traversal."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains any part files. An interrupted write may leave none."""
    return any(name.startswith("part-") for name in list_dir(spark, folder))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, failing if it already exists."""
    write_text(spark, f"{path}.draft", text)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        hadoop_path.suffix(".draft"), hadoop_path
    ):
        raise FileExistsError(f"{path} was published by another writer")


def require_input(spark: SparkSession, path: str) -> None:
    """Fail if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Fail if the paths overlap, since writing under ``target`` could then modify ``source``."""
    longer, shorter = sorted(
        (join_path(qualify_path(spark, path), "") for path in (source, target)),
        key=len,
        reverse=True,
    )
    if longer.startswith(shorter):
        raise ValueError(f"the output {target} overlaps the input {source}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` contains anything other than Spark output, so a typo cannot delete unrelated files."""
    unexpected_entries = [
        name
        for name in list_dir(spark, path)
        if not SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"refusing to replace {path}: {unexpected_entries[0]} is not part of a Spark output"
        )
