"""Jobs that write protected data. Each requires a secret key, which is never persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.crypto import Key, MountedKey, require_key
from spokehouse.operators.cleaning import empty_strings_to_null
from spokehouse.operators.frames import union_with_label
from spokehouse.operators.protection import decrypt_columns, encrypt_columns
from spokehouse.plans.silver import Source, load_silver
from spokehouse.privacy.protect import protect_table
from spokehouse.privacy.roles import dataset_name, export_role_views
from spokehouse.sources import files
from spokehouse.sources.csv import csv_round_trip, csv_scan_any_encoding, cast_columns
from spokehouse.sources.csv_rejects import LoadResult, load_with_rejects
from spokehouse.sources.parquet import parquet_export
from spokehouse.sources.raw import read_raw
from spokehouse.sources.scratch import get_output_or_scratch_dir

# The amount is the only numeric column. Ids and postal codes remain strings to preserve leading zeros.
CUSTOMER_TYPES = {"montant_achat": "double"}

# Maps the customer file's accented headers to table column names.
CUSTOMER_HEADERS = {
    "prénom": "prenom",
    "téléphone": "telephone",
    "ville_résidence": "ville",
}

# Maps user account columns to the names that PII detection recognises.
ACCOUNT_ALIASES = {
    "user_id": "id",
    "last_name": "nom",
    "first_name": "prenom",
    "email": "courriel",
}

CONTACT_COLUMNS = ["email", "telephone"]


def read_customer_files(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read customer CSV files of mixed encodings as the customer table, with each row's ``encoding``."""
    raw_df = csv_scan_any_encoding(spark, csv_path, encoding_column="encoding")
    return cast_columns(raw_df.withColumnsRenamed(CUSTOMER_HEADERS), CUSTOMER_TYPES)


def load_customer_files(spark: SparkSession, csv_path: str, out_dir: str) -> LoadResult:
    """Load customer CSV files, quarantining records with extra fields or an invalid amount."""
    return load_with_rejects(
        spark, csv_path, out_dir, dict.fromkeys(CUSTOMER_TYPES, "bad_amount")
    )


def release_customer_file(
    spark: SparkSession,
    csv_path: str,
    out_path: str,
    key: Key,
    drop_source: bool = False,
    load_dir: str | None = None,
) -> DataFrame:
    """Protect a customer CSV of any supported layout, write it as UTF-8 CSV, and read it back.

    The output retains the plaintext columns for the admin view. Set ``drop_source`` for files shared
    with anyone else. A malformed record fails the job unless ``load_dir`` is set, in which case
    :func:`load_customer_files` quarantines it there. That directory contains plaintext PII.
    """
    require_key(key)
    files.require_disjoint_paths(spark, csv_path, out_path)
    if load_dir is None:
        customers = cast_columns(csv_scan_any_encoding(spark, csv_path), CUSTOMER_TYPES)
    else:
        files.require_disjoint_paths(spark, load_dir, out_path)
        customers = load_customer_files(spark, csv_path, load_dir).accepted.drop(
            "outcome"
        )
    return csv_round_trip(protect_table(customers, key, drop_source), out_path)


def build_protected_customer_table(
    spark: SparkSession, raw_dir: str, key: Key
) -> DataFrame:
    """Protect the customer table, treating empty strings as null because CSV exports cannot distinguish them."""
    return protect_table(
        empty_strings_to_null(read_raw(spark, raw_dir, "customer_records")), key
    )


def release_role_views(
    spark: SparkSession, raw_dir: str, key: Key, out_dir: str | None = None
) -> DataFrame:
    """Export the protected customer table per role and return the union, with nulls in restricted columns."""
    protected_df = build_protected_customer_table(spark, raw_dir, key)
    exports = export_role_views(protected_df, get_output_or_scratch_dir(spark, out_dir))
    labeled_exports = {
        role: df.withColumn("dataset", F.lit(dataset_name(role)))
        for role, df in exports.items()
    }
    return union_with_label(labeled_exports, "role_name").select(
        "role_name", "dataset", *protected_df.columns
    )


def protect_user_accounts(
    spark: SparkSession, source: Source, key: Key, out_dir: str | None = None
) -> DataFrame:
    """Write a shareable copy of the user accounts, without plaintext ids, names or emails."""
    accounts = load_silver(spark, source).users.withColumnsRenamed(ACCOUNT_ALIASES)
    return parquet_export(
        protect_table(accounts, key, drop_source=True),
        get_output_or_scratch_dir(spark, out_dir),
    )


def encrypt_contact_columns(
    spark: SparkSession,
    raw_dir: str,
    key: bytes | MountedKey,
    out_dir: str | None = None,
) -> DataFrame:
    """Write encrypted customer emails and phone numbers, then read the table back and decrypt them."""
    contacts = read_raw(spark, raw_dir, "customer_records").select(
        "id_client", *CONTACT_COLUMNS
    )
    encrypted_df = parquet_export(
        encrypt_columns(contacts, CONTACT_COLUMNS, key),
        get_output_or_scratch_dir(spark, out_dir),
    )
    return decrypt_columns(encrypted_df, CONTACT_COLUMNS, key)
