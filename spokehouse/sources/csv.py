"""Read and write RFC 4180 CSV, with a header row, quotes escaped by doubling, and empty fields for nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.columns import column
from spokehouse.operators.frames import union_with_label
from spokehouse.session import run_concurrently
from spokehouse.sources import files
from spokehouse.sources.csv_files import CsvFiles, read_exported_csv

# By default, Spark escapes with a backslash, trims whitespace on write and truncates timestamps to milliseconds.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
FLOAT_PATTERN = (
    r"\A *+(?:[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+\z"
)

# Maps each inferred type to its Spark type, ordered from narrowest to widest.
INFERRED_TYPES = {"integer": "bigint", "float": "double", "text": "string"}


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV, overwriting ``path``. Nulls and empty strings are both written as empty fields."""
    files.require_safe_overwrite(df.sparkSession, path)
    # Quote empty fields in single-column output. Otherwise the row would be a blank line, which readers skip.
    single_column_options = (
        {"emptyValue": '""', "nullValue": '""'} if len(df.columns) == 1 else {}
    )
    df.write.options(**(WRITE_OPTIONS | single_column_options)).csv(
        path, mode="overwrite"
    )


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` and read it back with the same schema, using one task per file as the write did."""
    csv_export(df, path)
    return read_exported_csv(df.sparkSession, path, df.schema)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: Sequence[str] = (),
    multiline: bool | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read UTF-8 CSV. Without a schema, column names come from the header and types are inferred from all rows.

    By default, only empty fields are null. ``missing`` lists additional strings, such as ``NA``, to read as
    null and ignore during type inference. Passing ``schema`` and ``multiline`` (whether quoted fields contain
    line breaks) each saves a pass over the files. For multiline files, passing the record delimiter as
    ``line_end`` saves another pass and allows files of any size to be streamed.
    """
    if schema is not None and missing:
        raise ValueError(
            "texts for missing values can be given only when types are inferred"
        )
    source = CsvFiles.open(spark, path, multiline, line_end)
    if schema is not None:
        return source.table(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    string_df = source.table()
    if missing:
        string_df = string_df.withColumns(
            {
                name: F.when(~column(name).isin(*missing), column(name))
                for name in string_df.columns
            }
        )
    return cast_columns(string_df, infer_types(string_df))


def csv_scan_text(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read UTF-8 CSV with all columns as strings, preserving leading zeros."""
    return CsvFiles.open(spark, path, multiline).table()


def csv_scan_columns(
    spark: SparkSession, path: str, cols: Sequence[str], multiline: bool | None = None
) -> DataFrame:
    """Read only the given columns and infer their types. Other columns are not parsed."""
    string_df = csv_scan_text(spark, path, multiline).select(*map(column, cols))
    return cast_columns(string_df, infer_types(string_df))


def csv_scan_any_encoding(
    spark: SparkSession, path: str, encoding_column: str | None = None
) -> DataFrame:
    """Read all columns as strings, detecting each file's encoding as UTF-8 (with or without a BOM) or Latin-1.

    Files with any invalid UTF-8 fall back to Latin-1. ``encoding_column`` adds the detected encoding to each row.
    """
    return CsvFiles.open_any_encoding(spark, path).table(
        encoding_column=encoding_column
    )


def describe_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Apply :func:`describe_columns` to CSV datasets with unknown schemas, labelled by ``table_name``."""
    string_dfs = run_concurrently(
        spark, lambda name: csv_scan_text(spark, paths[name]), paths
    )
    return union_with_label(
        {name: describe_columns(df) for name, df in string_dfs.items()}, "table_name"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each string column's ordinal position, narrowest inferred type and null count, in one full scan.

    Dates are inferred as ``text``, and all-null columns as ``float``.
    """
    type_names = F.lit(list(INFERRED_TYPES))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.coalesce(
                F.get(type_names, F.max(_type_rank(column(name)))), F.lit("float")
            ).alias("inferred_type"),
            F.count_if(column(name).isNull()).alias("missing"),
        )
        for ordinal, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the Spark type of each string column using :func:`describe_columns`."""
    return {
        row.column_name: INFERRED_TYPES[row.inferred_type]
        for row in describe_columns(df).collect()
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types``, where present, and leave the others unchanged."""
    return df.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in types.items()
            if name in df.columns
        }
    )


def _type_rank(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``value``."""
    is_integer = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return (
        F.when(is_integer, 0)
        .when(value.rlike(FLOAT_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
