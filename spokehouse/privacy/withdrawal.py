"""Republish role-specific datasets after an access policy change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.crypto import Key, require_key
from spokehouse.plans import access
from spokehouse.plans.gold import GOLD_TABLE
from spokehouse.privacy import roles
from spokehouse.privacy.release import build_protected_customer_table
from spokehouse.session import run_concurrently
from spokehouse.sources import files

REPORT_SCHEMA = "role_name string, withdrawn boolean, rows_before bigint, rows_after bigint, columns_after string"


def revoke_role_access(
    spark: SparkSession,
    raw_dir: str,
    key: Key,
    gold_dir: str,
    views_dir: str,
    grants: access.Grants,
    policy: roles.ColumnPolicy,
) -> DataFrame:
    """Republish Gold with new ``grants`` and the customer views with a new ``policy``, and return a per-role report.

    Existing datasets are discovered in the two output directories, so the previous policy is not needed. A role omitted
    from the new policy gets an empty dataset. Reported row counts and columns are read back from the published files.
    """
    require_key(key)
    for output_dir in (gold_dir, views_dir):
        files.require_disjoint_paths(spark, raw_dir, output_dir)

    def read_role_datasets() -> dict[tuple[str, bool, str], DataFrame]:
        gold_dfs = access.read_published_datasets(spark, gold_dir, GOLD_TABLE)
        view_dfs = roles.read_exported_views(spark, views_dir, policy)
        return {
            **{(role, role not in grants, "rows"): df for role, df in gold_dfs.items()},
            **{(role, role not in policy, "view"): df for role, df in view_dfs.items()},
        }

    def count_rows(datasets: Mapping[tuple, DataFrame]) -> dict[tuple, int]:
        return run_concurrently(
            spark, lambda dataset_key: datasets[dataset_key].count(), datasets
        )

    counts_before = count_rows(read_role_datasets())
    access.publish_gold(spark, raw_dir, gold_dir, grants)
    roles.export_role_views(
        build_protected_customer_table(spark, raw_dir, key), views_dir, policy=policy
    )
    datasets = read_role_datasets()
    report_rows = [
        (
            *dataset_key[:2],
            counts_before.get(dataset_key, 0),
            count,
            ",".join(sorted(datasets[dataset_key].columns)) if count else None,
        )
        for dataset_key, count in count_rows(datasets).items()
    ]
    return spark.createDataFrame(report_rows, REPORT_SCHEMA)
