"""Helpers for safely referencing column and table names that come from files or user input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating ``name`` as a literal identifier."""
    return F.col(quote_identifier(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
