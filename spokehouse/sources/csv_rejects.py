"""Permissive CSV loading: short records are padded, and invalid records are quarantined with a reject reason."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.columns import column
from spokehouse.operators.frames import count_by_group, union_all
from spokehouse.sources import files
from spokehouse.sources.csv import FLOAT_PATTERN
from spokehouse.sources.csv_files import CsvFiles
from spokehouse.sources.parquet import parquet_export
from spokehouse.sources.scratch import ScratchDir

ACCEPTED_OUTCOMES = ("ok", "padded")


class LoadResult(NamedTuple):
    """The accepted and rejected records of a load. Each record is in exactly one of the two tables."""

    accepted: DataFrame
    rejected: DataFrame

    def all_records(self) -> DataFrame:
        """Return every record's values with its ``outcome`` and, if it was rejected, the ``bad_value``."""
        return union_all([self.accepted, self.rejected.drop("all_fields")])

    def counts(self) -> DataFrame:
        """Count records by outcome."""
        counts_df = count_by_group(self.all_records(), ["outcome"], "records")
        return counts_df.select(
            "outcome",
            F.col("outcome").isin(*ACCEPTED_OUTCOMES).alias("accepted"),
            "records",
        )


def validate_records(source: CsvFiles, numeric_cols: Mapping[str, str]) -> DataFrame:
    """Return each record with the header's columns plus ``outcome``, ``bad_value`` and ``all_fields``.

    ``numeric_cols`` maps each numeric column to its reject reason for non-numeric values. The first matching outcome
    applies: ``extra_fields``, those reject reasons, ``padded``, then ``ok``. Rejected records get null numeric columns.
    """
    if conflicts := {"outcome", "bad_value", "all_fields"} & {
        name.lower() for name in source.names
    }:
        raise ValueError(
            f"the load needs the column name {conflicts.pop()} for its own use"
        )
    num_cols = len(source.names)
    values = {name: F.get("fields", i) for i, name in enumerate(source.names)}
    errors = [
        _validation_error(
            F.size("fields") > num_cols, "extra_fields", F.get("fields", num_cols)
        )
    ]
    errors += [
        _validation_error(
            ~values[name].rlike(FLOAT_PATTERN), numeric_cols[name], values[name]
        )
        for name in numeric_cols
        if name in values
    ]
    error = F.coalesce(*errors)
    for name in numeric_cols.keys() & values.keys():
        values[name] = F.when(error.isNull(), values[name].try_cast("double"))
    return source.records().select(
        *(value.alias(name) for name, value in values.items()),
        F.coalesce(
            error["outcome"],
            F.when(F.size("fields") < num_cols, "padded").otherwise("ok"),
        ).alias("outcome"),
        error["value"].alias("bad_value"),
        F.when(error.isNotNull(), F.col("fields")).alias("all_fields"),
    )


def load_with_rejects(
    spark: SparkSession, csv_path: str, out_dir: str, numeric_cols: Mapping[str, str]
) -> LoadResult:
    """Validate UTF-8 or Latin-1 files and overwrite ``out_dir/accepted`` and ``out_dir/rejected`` with the results."""
    files.require_disjoint_paths(spark, csv_path, out_dir)
    source = CsvFiles.open_any_encoding(spark, csv_path)
    is_accepted = F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    with ScratchDir(spark) as scratch:
        validated_df = scratch.store(validate_records(source, numeric_cols))
        accepted_df = validated_df.filter(is_accepted).select(
            *map(column, source.names), "outcome"
        )
        return LoadResult(
            parquet_export(accepted_df, files.join_path(out_dir, "accepted")),
            parquet_export(
                validated_df.filter(~is_accepted), files.join_path(out_dir, "rejected")
            ),
        )


def _validation_error(condition: Column, outcome: str, value: Column) -> Column:
    return F.when(
        condition, F.struct(F.lit(outcome).alias("outcome"), value.alias("value"))
    )
