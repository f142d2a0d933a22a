"""DataFrame helpers for unions, counts and previews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.columns import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter that references it. A generator
    blocks this, and a single-row generator is far cheaper than parsing the same string several times.
    """
    if not columns:
        return df
    aliases = {name: f"_once_{index}" for index, name in enumerate(columns)}
    values = F.struct(*(columns[name].alias(alias) for name, alias in aliases.items()))
    generated_df = df.select("*", F.inline(F.array(values)))
    return generated_df.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def count_by_group(
    df: DataFrame, keys: Sequence[str], out: str = "row_count"
) -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*map(column, keys)).agg(F.count("*").alias(out))


def preview(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, nulls last, or ``n`` arbitrary rows if no order is given."""
    ordered_df = (
        df.orderBy(*(column(name).asc_nulls_last() for name in order_by))
        if order_by
        else df
    )
    return ordered_df.limit(n)
