"""Cleaning steps that chain with ``DataFrame.transform``.

Unparseable strings become null instead of failing the load; the data quality jobs count them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from spokehouse.functions import temporal
from spokehouse.functions.columns import column
from spokehouse.functions.numeric import parse_decimal
from spokehouse.functions.text import normalise_label
from spokehouse.operators.frames import with_columns_once
from spokehouse.operators.joins import lookup_join


def select_rename(
    df: DataFrame, columns: Mapping[str, str] | Sequence[str | tuple[str, str]]
) -> DataFrame:
    """Select the listed columns in order, renaming any given as ``(old, new)`` pairs or as a mapping."""
    items = columns.items() if isinstance(columns, Mapping) else columns
    return df.select(
        *(
            column(item) if isinstance(item, str) else column(item[0]).alias(item[1])
            for item in items
        )
    )


def find_first_string_and_numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the first string column and the first numeric column."""
    selected_cols = []
    for label, data_type in (("text", StringType), ("numeric", NumericType)):
        names = [
            field.name for field in schema if isinstance(field.dataType, data_type)
        ]
        if not names:
            raise ValueError(f"the dataset has no {label} column")
        selected_cols.append(names[0])
    return selected_cols


def select_by_type(df: DataFrame) -> DataFrame:
    """Select the first string column and the first numeric column; raise ``ValueError`` if either is missing."""
    return select_rename(df, find_first_string_and_numeric_columns(df.schema))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column. Keeps empty strings and, unlike ``dropna``, NaN."""
    return reduce(lambda acc, name: acc.filter(column(name).isNotNull()), cols, df)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a default cast to the column's type. Keeps empty strings and, unlike ``fillna``, NaN."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value).cast(schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    return df.withColumns(
        {
            name: F.nullif(column(name), F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def filter_pattern(df: DataFrame, cols: Sequence[str], regex: str) -> DataFrame:
    """Keep rows in which every listed column matches ``regex``. Null never matches."""
    return reduce(lambda acc, name: acc.filter(column(name).rlike(regex)), cols, df)


def filter_year_after(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep rows whose date string has a year after ``year``, even if the full date cannot be parsed."""
    return df.filter(temporal.written_year(column(col)) > year)


def filter_valid_spans(
    df: DataFrame, start: str, end: str, min_length: timedelta
) -> DataFrame:
    """Keep rows with non-null ``start`` and ``end`` and a positive duration of at least ``min_length``."""
    return df.filter(temporal.is_valid_span(column(start), column(end), min_length))


def parse_numeric(
    df: DataFrame, cols: Sequence[str], data_type: str = "decimal(18,8)"
) -> DataFrame:
    """Parse strings in plain decimal notation as ``data_type``."""
    return df.withColumns(
        {name: parse_decimal(column(name), data_type) for name in cols}
    )


def normalize_labels(df: DataFrame, col: str, synonyms: Mapping[str, str]) -> DataFrame:
    """Map values that contain a synonym to its canonical label, and title-case the rest."""
    return df.withColumn(col, normalise_label(column(col), synonyms))


def parse_mixed_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse string columns that mix ``yyyy-MM-dd`` and ``dd/MM/yyyy`` as dates."""
    return df.withColumns(
        {name: temporal.parse_mixed_date(column(name)) for name in cols}
    )


def cast_temporal(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast ISO date or timestamp strings to each column's target type: ``date`` or ``timestamp_ntz``."""
    return with_columns_once(
        df,
        {
            name: temporal.parse_time(column(name).cast("string")).cast(dtype)
            for name, dtype in types.items()
        },
    )


def add_duration_minutes(
    df: DataFrame, start: str, end: str, out: str = "duration_minutes"
) -> DataFrame:
    """Add the unrounded duration in minutes, or 0 if ``end`` precedes ``start`` or either is null."""
    return df.withColumn(
        out,
        F.greatest(temporal.minutes_between(column(start), column(end)), F.lit(0.0)),
    )


def add_end_time(
    df: DataFrame, start: str, seconds: str, out: str = "end_time"
) -> DataFrame:
    """Add an end timestamp computed as ``start`` plus ``seconds``; null if either is null."""
    return df.withColumn(
        out, column(start) + column(seconds) * temporal.interval(timedelta(seconds=1))
    )


def drop_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Keep rows whose join key exists in ``parent``. Null keys are dropped; duplicate parent keys do not fan out."""
    matched_df = lookup_join(
        child, parent.select(column(on)).distinct(), [on], "left_semi"
    )
    return select_rename(matched_df, child.columns)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Spark applies the group limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
