"""Wrappers that run the privacy jobs with a hard-coded demo key, for use on synthetic data.

Anyone can recover data protected with this key. For real data, call the jobs directly with a secret key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from spokehouse.privacy import insights, release, views

DEMO_KEY = "test-key-1"
DEMO_CIPHER_KEY = hashlib.sha256(DEMO_KEY.encode("utf-8")).digest()


def pseudonymized_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each customer id with its pseudonym."""
    return views.pseudonymized_ids(spark, raw_dir, DEMO_KEY)


def hashed_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the keyed hash of each customer's email."""
    return views.hashed_emails(spark, raw_dir, DEMO_KEY)


def pseudonymized_ids_and_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the pseudonymised id and email hash of each customer row."""
    return views.pseudonymized_ids_and_emails(spark, raw_dir, DEMO_KEY)


def protected_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the customer table with both plaintext and protected columns."""
    return views.protected_customers(spark, raw_dir, DEMO_KEY)


def marketing_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the marketing role's view of the customer table."""
    return views.customers_for_role(spark, raw_dir, DEMO_KEY)


def release_role_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export each role's CSV to a scratch directory and return the exported rows."""
    return release.release_role_views(spark, raw_dir, DEMO_KEY)


def protect_user_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write a shareable copy of the user accounts to a scratch directory and return it."""
    return release.protect_user_accounts(spark, raw_dir, DEMO_KEY)


def encrypt_contact_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write encrypted contacts to a scratch directory, then read them back and decrypt them."""
    return release.encrypt_contact_columns(spark, raw_dir, DEMO_CIPHER_KEY)


def spend_by_area(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return purchase totals per generalised area."""
    return insights.spend_by_area(spark, raw_dir, DEMO_KEY)


def match_customers_to_riders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return purchase and trip totals per hashed email."""
    return insights.match_customers_to_riders(spark, raw_dir, DEMO_KEY)
