"""Tests for PII protection by column name, data releases and encryption. All personal data and keys are synthetic."""

from __future__ import annotations

import csv
import hmac
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.functions.crypto import MountedKey, hmac_padded_keys
from spokehouse.operators import protection
from spokehouse.privacy import release, roles
from spokehouse.privacy.names import FIRST_NAMES, LAST_NAMES
from spokehouse.privacy.protect import (
    MissingPiiColumnWarning,
    protect_table,
    with_generalized_area,
)
from spokehouse.session import DEFAULT_SETTINGS, temporary_settings
from spokehouse.sources.raw import read_raw
from tests.support import assert_same_rows, get_final_plan, create_df, collect_rows

HMAC_KEY = "privacy-test-key"
CIPHER_KEY = bytes(range(32))


def compute_hmac(text):
    return hmac.digest(HMAC_KEY.encode(), text.encode(), "sha256").hex()


def read_csv_header(csv_dir):
    with next(csv_dir.glob("*.csv")).open(encoding="utf-8", newline="") as csv_file:
        return next(csv.reader(csv_file))


@pytest.fixture
def customers(spark, awkward_dir):
    return read_raw(spark, awkward_dir, "customer_records")


@pytest.mark.parametrize("pool", [FIRST_NAMES, LAST_NAMES])
def test_substitute_names_are_uniformly_distributed(spark, pool):
    assert len(set(pool)) == len(pool) >= 50
    names_df = protection.substitute_names(
        spark.range(200 * len(pool)), "id", "name", pool
    )
    counts = Counter(row.name for row in names_df.collect())
    assert set(counts) == set(pool)
    assert 140 < min(counts.values()) and max(counts.values()) < 260


def test_pii_columns_resolve_to_first_matching_alias(spark):
    schema = "id int, client_id int, phone string, tel string, mail string"
    df = create_df(spark, [(7, 8, "0123", "4567", "a@b.example")], schema)
    with pytest.warns(MissingPiiColumnWarning) as warnings:
        protected_df = protect_table(df, HMAC_KEY)
    assert len(warnings) == 3
    assert protected_df.columns == [
        *df.columns,
        "tel_masque",
        "id_client_pseudo",
        "email_hash",
    ]
    assert collect_rows(protected_df)[0][5:] == (
        "XX67",
        compute_hmac("8")[:16],
        compute_hmac("a@b.example"),
    )


def test_drop_source_also_drops_unused_aliases_and_postal_codes(spark):
    df = create_df(
        spark,
        [],
        "tel string, phone string, cp string, city string, montant_achat double",
    )
    assert protect_table(df, HMAC_KEY, drop_source=True).columns == [
        "montant_achat",
        "tel_masque",
        "ville_generalisee",
    ]


def test_area_generalization_is_skipped_without_city_column(spark):
    assert protect_table(create_df(spark, [], "cp string"), HMAC_KEY).columns == ["cp"]


def test_area_uses_first_non_null_postal_code_even_if_invalid_and_skips_blank_cities(
    spark,
):
    rows = [("bad", "69001", " ", "nantes"), (None, "69001", "Lille", None)]
    df = create_df(
        spark, rows, "code_postal string, cp string, ville string, city string"
    )
    assert [row.ville_generalisee for row in with_generalized_area(df).collect()] == [
        "REG_N",
        "69",
    ]


def test_protect_table_requires_key_and_does_not_shuffle(spark, customers):
    with pytest.raises(ValueError, match="key is required"):
        protect_table(customers, "")
    assert "Exchange" not in get_final_plan(protect_table(customers, HMAC_KEY))


def test_default_settings_redact_keys_from_explain_output(spark, customers, capsys):
    redaction_conf = "spark.sql.redaction.string.regex"
    with temporary_settings(spark, {redaction_conf: DEFAULT_SETTINGS[redaction_conf]}):
        protection.encrypt_columns(
            protect_table(customers, HMAC_KEY), ["email"], CIPHER_KEY
        ).explain(extended=True)
    explain_output = capsys.readouterr().out.lower()
    assert "sha2" in explain_output
    assert not any(
        secret.hex()[:16] in explain_output
        for secret in (*hmac_padded_keys(HMAC_KEY), CIPHER_KEY)
    )


def test_mounted_key_matches_inline_key_and_does_not_leak_into_plan(
    spark, customers, tmp_path
):
    key_file = tmp_path / "key"
    key_file.write_bytes(CIPHER_KEY)
    mounted_key = MountedKey(str(key_file))
    protected_df = protect_table(customers, mounted_key)
    assert_same_rows(protected_df, collect_rows(protect_table(customers, CIPHER_KEY)))

    encrypted_df = protection.encrypt_columns(protected_df, ["email"], mounted_key)
    decrypted_df = protection.decrypt_columns(encrypted_df, ["email"], CIPHER_KEY)
    assert_same_rows(
        decrypted_df.select("email"), collect_rows(customers.select("email"))
    )
    plan = get_final_plan(encrypted_df).lower()
    assert not any(
        secret.hex()[:16] in plan
        for secret in (*hmac_padded_keys(CIPHER_KEY), CIPHER_KEY)
    )


def test_release_handles_latin_1_file_with_accented_headers(spark, tmp_path):
    source_path = tmp_path / "clients.csv"
    output_dir = tmp_path / "out"
    header = "id_client,nom,prénom,téléphone,code_postal,ville_résidence,montant_achat"
    source_path.write_bytes(
        f'{header}\n007,NA,Zoé,00 11 22,01000,"Évry\nCedex",-3.5\n,,,,,,\n'.encode(
            "latin-1"
        )
    )
    for _ in range(2):
        with pytest.warns(MissingPiiColumnWarning, match="email"):
            released_df = release.release_customer_file(
                spark, str(source_path), str(output_dir), HMAC_KEY
            )
    populated_row, empty_row = sorted(
        released_df.collect(), key=lambda row: row.id_client is None
    )
    assert populated_row[:7] == (
        "007",
        "NA",
        "Zoé",
        "00 11 22",
        "01000",
        "Évry\nCedex",
        -3.5,
    )
    assert (
        populated_row.nom_masque in LAST_NAMES
        and populated_row.prenom_masque in FIRST_NAMES
    )
    assert populated_row[9:] == ("XX XX 22", "01", compute_hmac("007")[:16])
    assert set(empty_row) == {None, "REG_INCONNU"}
    assert read_csv_header(output_dir) == released_df.columns
    assert (
        "téléphone_masque"
        in roles.select_columns_for_role(released_df, "Support_Client_N1").columns
    )


def test_role_exports_contain_only_allowed_columns(spark, awkward_dir, tmp_path):
    all_columns = release.release_role_views(
        spark, awkward_dir, HMAC_KEY, str(tmp_path)
    ).columns[2:]
    assert {
        role_dir.name.removeprefix("clients_data_view_"): read_csv_header(role_dir)
        for role_dir in tmp_path.iterdir()
    } == {
        "Analyste_Marketing": [
            "id_client_pseudo",
            "montant_achat",
            "ville_generalisee",
        ],
        "Support_Client_N1": [
            "id_client_pseudo",
            "nom_masque",
            "prenom_masque",
            "telephone_masque",
            "montant_achat",
        ],
        "Admin_Securite": all_columns,
    }


def test_unknown_role_aborts_all_exports(spark, customers, tmp_path):
    with pytest.raises(ValueError, match="unknown role"):
        roles.export_role_views(
            customers, str(tmp_path), [roles.MARKETING_ROLE, "Stagiaire"]
        )
    assert list(tmp_path.iterdir()) == []


def test_export_rejects_path_traversal_in_role_name(spark, customers, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        roles.export_role_views(
            customers, str(tmp_path), policy={"/../elsewhere": roles.ALL_COLUMNS}
        )


def test_single_export_failure_fails_job(spark, customers, tmp_path):
    (tmp_path / roles.dataset_name(roles.MARKETING_ROLE)).write_text("in the way")
    with pytest.raises(FileExistsError):
        roles.export_role_views(protect_table(customers, HMAC_KEY), str(tmp_path))


def test_preview_skips_policy_columns_missing_from_table(spark, customers):
    preview_df = roles.preview_role(customers, roles.MARKETING_ROLE)
    assert (preview_df.columns, preview_df.count()) == (["montant_achat"], 5)


def test_contacts_are_stored_only_as_ciphertext_with_unique_nonces(
    spark, awkward_dir, customers, tmp_path
):
    result_df = release.encrypt_contact_columns(
        spark, awkward_dir, CIPHER_KEY, str(tmp_path)
    )
    plaintext_columns = ["id_client", "email", "telephone"]
    assert_same_rows(
        result_df.select(plaintext_columns),
        collect_rows(customers.select(plaintext_columns)),
    )
    assert pq.read_table(tmp_path).column_names == [
        "id_client",
        "email_cipher",
        "telephone_cipher",
    ]
    pairs = collect_rows(result_df.select("email", "email_cipher"))
    assert all(
        (
            ciphertext is None
            if email is None
            else len(ciphertext) == len(email.encode()) + 28
        )
        for email, ciphertext in pairs
    )
    nonces = [bytes(ciphertext[:12]) for _, ciphertext in pairs if ciphertext]
    assert len(set(nonces)) == len(nonces)


def test_decrypt_rejects_wrong_key_or_tampered_ciphertext(spark):
    encrypted_df = protection.encrypt_columns(
        create_df(spark, [("a@b.example",)], "email string"), ["email"], CIPHER_KEY
    )
    tampered_df = encrypted_df.withColumn(
        "email_cipher", F.concat("email_cipher", F.lit(b"x"))
    )
    for df, key in ((encrypted_df, bytes(32)), (tampered_df, CIPHER_KEY)):
        with pytest.raises(Exception, match="Tag mismatch"):
            protection.decrypt_columns(df, ["email"], key).collect()
    with pytest.raises(ValueError, match="32 bytes"):
        protection.decrypt_columns(encrypted_df, ["email"], b"short")
