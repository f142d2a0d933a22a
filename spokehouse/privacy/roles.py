"""Role-based column access policies for the protected customer table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.cleaning import select_rename
from spokehouse.operators.frames import create_empty_df, preview
from spokehouse.privacy.protect import PHONE_COLUMNS
from spokehouse.session import run_concurrently
from spokehouse.sources import files
from spokehouse.sources.csv import csv_export, csv_round_trip, csv_scan_text
from spokehouse.sources.parquet import TOMBSTONE_SCHEMA

ALL_COLUMNS = ("*",)
MARKETING_ROLE = "Analyste_Marketing"

ColumnPolicy = Mapping[str, Sequence[str]]

# Allowed columns for each company role, in output order.
CUSTOMER_POLICY: ColumnPolicy = {
    MARKETING_ROLE: ("id_client_pseudo", "montant_achat", "ville_generalisee"),
    "Support_Client_N1": (
        "id_client_pseudo",
        "nom_masque",
        "prenom_masque",
        *(f"{name}_masque" for name in PHONE_COLUMNS),
        "montant_achat",
    ),
    "Admin_Sécurité": ALL_COLUMNS,
}

# Naming convention for each role's export directory.
DATASET_PREFIX = "clients_data_view_"
FOLDER_NAME_TRANSLATION = str.maketrans({" ": "_", "é": "e", "É": "E"})


def select_columns_for_role(
    df: DataFrame, role: str, policy: ColumnPolicy = CUSTOMER_POLICY
) -> DataFrame:
    """Select the columns that a role may access, skipping any missing from ``df``."""
    if role not in policy:
        raise ValueError(f"unknown role {role!r}; the policy has {', '.join(policy)}")
    if tuple(policy[role]) == ALL_COLUMNS:
        return df
    return select_rename(df, [name for name in policy[role] if name in df.columns])


def preview_role(
    df: DataFrame, role: str, n: int = 5, policy: ColumnPolicy = CUSTOMER_POLICY
) -> DataFrame:
    """Return the first ``n`` rows of a role's view, ordered by all its columns for a deterministic result."""
    view = select_columns_for_role(df, role, policy)
    return preview(view, n, view.columns)


def dataset_name(role: str) -> str:
    """Return the name of a role's export directory."""
    return files.validate_path_segment(
        DATASET_PREFIX + role.translate(FOLDER_NAME_TRANSLATION)
    )


def export_role_views(
    df: DataFrame,
    out_dir: str,
    roles: Sequence[str] | None = None,
    policy: ColumnPolicy = CUSTOMER_POLICY,
) -> dict[str, DataFrame]:
    """Write one CSV dataset per role under ``out_dir`` and read each one back.

    An unknown role raises before anything is written, and any failed export fails the job. ``df`` is
    not cached: each export reads only its own columns, and no plaintext copy is left on the executors.
    Stale exports for roles removed from the policy are first overwritten with an empty dataset.
    """
    views = {
        role: select_columns_for_role(df, role, policy)
        for role in (policy if roles is None else roles)
    }
    paths = {role: files.join_path(out_dir, dataset_name(role)) for role in views}
    if len(set(paths.values())) < len(paths):
        raise ValueError("two roles would share one export folder")
    spark = df.sparkSession
    for name in _list_exported_datasets(spark, out_dir) - set(
        map(dataset_name, policy)
    ):
        csv_export(
            create_empty_df(spark, TOMBSTONE_SCHEMA), files.join_path(out_dir, name)
        )
    return run_concurrently(
        spark, lambda role: csv_round_trip(views[role], paths[role]), views
    )


def read_exported_views(
    spark: SparkSession, out_dir: str, policy: ColumnPolicy = CUSTOMER_POLICY
) -> dict[str, DataFrame]:
    """Read every export under ``out_dir`` as string columns, keyed by role.

    Roles missing from the policy take their name from the export directory.
    """
    role_by_dataset = {dataset_name(role): role for role in policy}
    return {
        role_by_dataset.get(name, name.removeprefix(DATASET_PREFIX)): csv_scan_text(
            spark, files.join_path(out_dir, name)
        )
        for name in _list_exported_datasets(spark, out_dir)
        if files.has_data_files(spark, files.join_path(out_dir, name))
    }


def read_view_as_role(
    spark: SparkSession, out_dir: str, role: str, policy: ColumnPolicy = CUSTOMER_POLICY
) -> DataFrame:
    """Read a role's export as string columns, or raise ``PermissionError`` if the role is not in the policy."""
    if role not in policy:
        raise PermissionError(f"role {role} may not read the customer table")
    return csv_scan_text(spark, files.join_path(out_dir, dataset_name(role)))


def _list_exported_datasets(spark: SparkSession, out_dir: str) -> set[str]:
    return {
        name
        for name in files.list_dir(spark, out_dir)
        if name.startswith(DATASET_PREFIX)
    }
