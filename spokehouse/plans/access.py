"""Table grants and row-level security, enforced by publishing one dataset per role.

Spark has no roles, so anyone with access to the session can read everything. The security boundary is
the storage permission on each role's directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.frames import count_by_group, union_with_label
from spokehouse.plans.gold import GOLD_TABLE, GoldSource, load_gold
from spokehouse.session import run_concurrently
from spokehouse.sources import files
from spokehouse.sources.parquet import (
    parquet_export,
    parquet_scan,
    write_parquet_tombstone,
)
from spokehouse.sources.scratch import (
    ScratchDir,
    get_output_or_scratch_dir,
    materialize,
)

# Maps role -> granted table -> SQL predicates. A row is visible if it matches at least one predicate.
Grants = Mapping[str, Mapping[str, Sequence[str]]]

GOLD_GRANTS: Grants = {
    "marketing_user": {GOLD_TABLE: ["true"]},
    "manager_lyon": {GOLD_TABLE: ["city_name = 'Lyon'"]},
}

# Tables containing personal data. The audit checks that no dashboard role can access them.
RESTRICTED_TABLES = ("user_accounts", "customer_records")


def get_row_policies(grants: Grants, role: str, table: str) -> Sequence[str]:
    """Return a role's row policies on a table, or raise ``PermissionError`` if it has no grant."""
    if table not in grants.get(role, {}):
        raise PermissionError(f"role {role} may not read table {table}")
    return grants[role][table]


def filter_rows_for_role(
    tables: Mapping[str, DataFrame], table: str, role: str, grants: Grants = GOLD_GRANTS
) -> DataFrame:
    """Return the rows of a table that a role may read. A grant with no policies returns no rows."""
    is_visible = reduce(
        or_, map(F.expr, get_row_policies(grants, role, table)), F.lit(False)
    )
    return tables[table].filter(is_visible)


def publish_role_rows(
    tables: Mapping[str, DataFrame],
    table: str,
    out_dir: str,
    grants: Grants = GOLD_GRANTS,
) -> dict[str, DataFrame]:
    """Write each role's rows to ``out_dir/<role>/<table>`` and return the written datasets.

    If any role is denied access to the table, nothing is written. Datasets published by earlier runs
    for roles that no longer have a grant are first overwritten with empty ones.
    """
    views = {role: filter_rows_for_role(tables, table, role, grants) for role in grants}
    paths = {role: _dataset_path(out_dir, role, table) for role in grants}
    spark = tables[table].sparkSession
    for role in _list_published_roles(spark, out_dir, table) - grants.keys():
        write_parquet_tombstone(spark, _dataset_path(out_dir, role, table))
    return run_concurrently(
        spark, lambda role: parquet_export(views[role], paths[role]), views
    )


def read_published_datasets(
    spark: SparkSession, out_dir: str, table: str
) -> dict[str, DataFrame]:
    """Return each role's dataset for a table under ``out_dir``, whether or not the role still has a grant."""
    roles = _list_published_roles(spark, out_dir, table)
    paths = {role: _dataset_path(out_dir, role, table) for role in roles}
    return {
        role: parquet_scan(spark, path)
        for role, path in paths.items()
        if files.has_data_files(spark, path)
    }


def read_as_role(
    spark: SparkSession,
    out_dir: str,
    table: str,
    role: str,
    grants: Grants = GOLD_GRANTS,
) -> DataFrame:
    """Return a role's published dataset, or raise ``PermissionError`` if its grant is missing or revoked."""
    get_row_policies(grants, role, table)
    return parquet_scan(spark, _dataset_path(out_dir, role, table))


def publish_gold(
    spark: SparkSession, source: GoldSource, out_dir: str, grants: Grants = GOLD_GRANTS
) -> dict[str, DataFrame]:
    """Build Gold once and publish the rows visible to each role."""
    with ScratchDir(spark) as scratch:
        return publish_role_rows(
            {GOLD_TABLE: scratch.store(load_gold(spark, source))},
            GOLD_TABLE,
            out_dir,
            grants,
        )


def get_gold_for_role(
    spark: SparkSession,
    source: GoldSource,
    role: str = "manager_lyon",
    grants: Grants = GOLD_GRANTS,
) -> DataFrame:
    """Return the Gold rows visible to ``role``."""
    return filter_rows_for_role(
        {GOLD_TABLE: load_gold(spark, source)}, GOLD_TABLE, role, grants
    )


def gold_role_datasets(
    spark: SparkSession,
    source: GoldSource,
    out_dir: str | None = None,
    grants: Grants = GOLD_GRANTS,
) -> DataFrame:
    """Publish Gold for every role and return all the published rows with their ``role_name``."""
    return union_with_label(
        publish_gold(spark, source, get_output_or_scratch_dir(spark, out_dir), grants),
        "role_name",
    )


def role_visibility_audit(
    spark: SparkSession, source: GoldSource, grants: Grants = GOLD_GRANTS
) -> DataFrame:
    """Count the Gold rows visible to each role per city. Raise ``ValueError`` if a role can read personal data."""
    for role in grants:
        for table in RESTRICTED_TABLES:
            _assert_access_denied(grants, role, table)
    tables = {GOLD_TABLE: materialize(load_gold(spark, source))}
    visible_df = union_with_label(
        {
            role: filter_rows_for_role(tables, GOLD_TABLE, role, grants)
            for role in grants
        },
        "role_name",
    )
    return count_by_group(visible_df, ["role_name", "city_name"], "gold_rows")


def _assert_access_denied(grants: Grants, role: str, table: str) -> None:
    try:
        get_row_policies(grants, role, table)
    except PermissionError:
        return
    raise ValueError(
        f"audit failed: role {role} is granted the restricted table {table}"
    )


def _dataset_path(out_dir: str, role: str, table: str) -> str:
    return files.join_path(
        out_dir, files.validate_path_segment(role), files.validate_path_segment(table)
    )


def _list_published_roles(spark: SparkSession, out_dir: str, table: str) -> set[str]:
    return {
        role
        for role in files.list_dir(spark, out_dir)
        if files.exists(spark, files.join_path(out_dir, role, table))
    }
