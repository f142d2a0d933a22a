"""Corpus table schemas and helpers for reading, hashing and sampling rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokehouse.functions.columns import column
from spokehouse.operators.frames import create_empty_df
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.raw import raw_path
from spokehouse.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# These ids are only used for reporting, so they may also be strings such as "algebra-17".
STRING_COMPATIBLE_ID_COLUMNS = ("item_id", "page_id")

# Rows are pre-sampled to this multiple of the target size, so sampling variance rarely leaves too few.
OVERSAMPLING = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, selecting and casting columns to match its declared schema.

    Missing columns are filled with nulls. A directory with no files yields an empty DataFrame.
    """
    try:
        raw_df = spark.read.parquet(raw_path(data_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, SCHEMAS[table])
    source_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name) if field.name in source_types else F.lit(None)
        is_string_id = (
            field.name in STRING_COMPATIBLE_ID_COLUMNS
            and source_types.get(field.name) == "string"
        )
        return (value if is_string_id else value.cast(field.dataType)).alias(field.name)

    return raw_df.select(*map(cast_field, StructType.fromDDL(SCHEMAS[table])))


def sanitised_text() -> Column:
    """Return the ``text`` column, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitised ``text``."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitised_text().alias("text"))


def row_key() -> Column:
    """Return a digest of the id and text, usable as a join key even when ids are null or duplicated."""
    content = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        F.lit(":"),
        sanitised_text(),
    )
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for deterministic tie-breaking. Maps are cast to strings because Spark cannot hash them."""
    values = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*(F.xxhash64(value) for value in values))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_per_class(
    df: DataFrame, label_col: str, item_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``item_col`` values per ``label_col``, with a 1-based rank in ``place``.

    Sampling is hash-based and therefore deterministic. Each class is downsampled map-side, so only about twice
    the sample size is shuffled.
    """
    df = df.select(label_col, item_col).dropna()
    sizes = materialize(df.groupBy(label_col).agg(F.count("*").alias("class_size")))
    sampled = lookup_join(df, sizes, [label_col]).filter(
        F.pmod(F.xxhash64(item_col), "class_size") < OVERSAMPLING * limit
    )
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(F.xxhash64(item_col), item_col)
    )
    return (
        sampled.select(label_col, item_col)
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )
