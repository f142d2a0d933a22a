"""Views of the customer table that apply individual PII protections or a role's column policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.crypto import Key
from spokehouse.operators import protection
from spokehouse.privacy.names import FIRST_NAMES, LAST_NAMES
from spokehouse.privacy.protect import protect_table, with_generalized_area
from spokehouse.privacy.roles import MARKETING_ROLE, select_columns_for_role
from spokehouse.sources.raw import read_raw


def marketing_view(customers: DataFrame, key: Key) -> DataFrame:
    """Return the pseudonymised id, amount and area for each customer row. Supports streaming input."""
    return select_columns_for_role(protect_table(customers, key), MARKETING_ROLE)


def substituted_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each customer's names alongside their deterministic substitutes."""
    return (
        _read_customers(spark, raw_dir)
        .select("id_client", "nom", "prenom")
        .transform(protection.substitute_names, "nom", "nom_masque", LAST_NAMES)
        .transform(protection.substitute_names, "prenom", "prenom_masque", FIRST_NAMES)
    )


def masked_phones(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each customer's phone number with all but the last two digits masked."""
    masked_df = protection.mask_digits(
        _read_customers(spark, raw_dir), "telephone", "telephone_masque"
    )
    return masked_df.select("id_client", "telephone_masque")


def masked_ids(spark: SparkSession, raw_dir: str, visible_digits: int = 4) -> DataFrame:
    """Mask each customer id, leaving the last ``visible_digits`` digits for caller verification."""
    ids = _read_customers(spark, raw_dir).select("id_client")
    return protection.mask_digits(
        ids, "id_client", "id_client_masque", visible_digits
    ).drop("id_client")


def generalized_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each customer's department, falling back to a coarse area if the postal code is missing or invalid."""
    return with_generalized_area(_read_customers(spark, raw_dir)).select(
        "id_client", "ville_generalisee"
    )


def pseudonymized_ids(spark: SparkSession, raw_dir: str, key: Key) -> DataFrame:
    """Return each customer row's id with its pseudonym."""
    return pseudonymized_ids_and_emails(spark, raw_dir, key).drop("email_hash")


def hashed_emails(spark: SparkSession, raw_dir: str, key: Key) -> DataFrame:
    """Return each customer row's id with the keyed hash of its email."""
    return pseudonymized_ids_and_emails(spark, raw_dir, key).drop("id_client_pseudo")


def pseudonymized_ids_and_emails(
    spark: SparkSession, raw_dir: str, key: Key
) -> DataFrame:
    """Return deterministic id and email tokens, joinable across tables and runs that use the same key."""
    return (
        _read_customers(spark, raw_dir)
        .transform(protection.pseudonymize_ids, "id_client", "id_client_pseudo", key)
        .transform(protection.hash_column, "email", "email_hash", key)
        .select("id_client", "id_client_pseudo", "email_hash")
    )


def protected_customers(spark: SparkSession, raw_dir: str, key: Key) -> DataFrame:
    """Return the customer table with all protected columns appended to the plaintext columns."""
    return protect_table(_read_customers(spark, raw_dir), key)


def customers_for_role(
    spark: SparkSession, raw_dir: str, key: Key, role: str = MARKETING_ROLE
) -> DataFrame:
    """Return the protected customer table restricted to the columns that ``role`` may access."""
    return select_columns_for_role(protected_customers(spark, raw_dir, key), role)


def _read_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "customer_records")
