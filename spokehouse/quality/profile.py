"""Column profiling and PII detection for the raw tables."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, quote_identifier
from spokehouse.operators.frames import union_with_label
from spokehouse.operators.skew import fits_one_task
from spokehouse.sources.raw import RawTables

# Strings that the source systems use to represent missing values.
NULL_PLACEHOLDERS = ("", "null", "inconnu", "inconnue")

# 2^14 HyperLogLog registers keep the distinct count's standard error below 1%, using 16 KB per column.
SKETCH_LG_REGISTERS = 14

# For large tables, per-task sketches are first merged in groups of this size.
SKETCHES_PER_MERGE = 512

# Match an email address or a French phone number anywhere in a string.
EMAIL_PATTERN = r"\w@[\w-]+\.\w"
PHONE_PATTERN = (
    r"(?:\+33 ?(?:\(0\))?|\b0)\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})\b"
)

# Map full-width characters, non-breaking spaces and non-ASCII digits to their ASCII equivalents.
COMPATIBILITY_CHARS = [
    chr(code_point) for code_point in (0xA0, 0x202F, 0x3000, *range(0xFF01, 0xFF5F))
]
CHAR_NORMALIZATION_MAP = {
    **{char: unicodedata.normalize("NFKC", char) for char in COMPATIBILITY_CHARS},
    **{
        digit: str(int(digit))
        for digit in map(chr, range(0x80, 0x10000))
        if digit.isdecimal()
    },
}


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each raw column's null count, placeholder count, maximum length and approximate distinct count.

    Each table is scanned once, and only one fixed-size summary per task is shuffled.
    """
    stats_by_table = {
        name: _compute_column_stats(df)
        for name, df in RawTables(spark, raw_dir).items()
    }
    return (
        union_with_label(stats_by_table, "table_name")
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "placeholder_count")
            ),
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def personal_data_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the values containing an email address or phone number in each raw string column.

    PII protection selects columns by name, so this scan reveals the columns it would miss.
    """
    counts_by_table = {}
    for table, df in RawTables(spark, raw_dir).items():
        count_exprs = [
            _contact_counts(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        if count_exprs:
            counts_by_table[table] = df.agg(
                F.array(*count_exprs).alias("findings")
            ).select(F.inline("findings"))
    return union_with_label(counts_by_table, "table_name")


def _compute_column_stats(df: DataFrame) -> DataFrame:
    group_keys = (
        []
        if fits_one_task(df)
        else [F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)]
    )
    column_stats = F.array(
        *(
            _column_stats_agg(quote_identifier(name), dtype == "string")
            for name, dtype in df.dtypes
        )
    )
    return (
        df.groupBy(*group_keys)
        .agg(F.map_from_arrays(F.lit(df.columns), column_stats).alias("by_column"))
        .select(F.explode("by_column"))
        .select(F.col("key").alias("column_name"), "value.*")
    )


def _column_stats_agg(value: str, is_string: bool) -> Column:
    """Aggregate one column's stats. Values are hashed because HLL sketches support few types and skip empty strings."""
    is_short = f"octet_length(trim({value})) <= {max(map(len, NULL_PLACEHOLDERS))}"
    placeholder_count_sql = (
        f"count_if({is_short} AND lower(trim({value})) IN {NULL_PLACEHOLDERS})"
        if is_string
        else "bigint(NULL)"
    )
    max_length_sql = f"max(length({value}))" if is_string else "int(NULL)"
    return F.expr(f"""struct(
            count(*) AS row_count,
            count_if({value} IS NULL) AS null_count,
            {placeholder_count_sql} AS placeholder_count,
            {max_length_sql} AS max_length,
            hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_LG_REGISTERS}) AS sketch
        )""")


def _contact_counts(name: str) -> Column:
    normalized = F.translate(
        column(name),
        "".join(CHAR_NORMALIZATION_MAP),
        "".join(CHAR_NORMALIZATION_MAP.values()),
    )
    value = F.when(
        F.octet_length(column(name)) > F.length(column(name)), normalized
    ).otherwise(column(name))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(column(name)).alias("filled"),
        F.count_if(value.contains("@") & value.rlike(EMAIL_PATTERN)).alias(
            "with_email"
        ),
        F.count_if(value.rlike(PHONE_PATTERN)).alias("with_phone"),
    )
