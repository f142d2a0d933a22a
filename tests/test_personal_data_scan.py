"""Tests for PII detection in free text. All email addresses and phone numbers are synthetic."""

from __future__ import annotations

from spokehouse.quality.profile import personal_data_scan
from tests.support import collect_rows, write_raw_tables


def test_detects_emails_and_phones_but_ignores_timestamps_and_ids(spark, tmp_path):
    pii_texts = [
        "écrire à a.b@mail.example",
        "rappeler au 00 11 22 33 44.",
        "+33 (0)0-11-22-33-44",
        "n° 0011223344",
    ]
    pii_texts += ["tél. ００ １１ ２２ ３３ ４４"]
    non_pii_texts = ["2024-01-02 03:04:05", "pièce 900112233445", "3 @ 5 €", "", None]
    logs = [
        (1, 1, text, "2024-01-02 03:04:05", None) for text in pii_texts + non_pii_texts
    ]
    scan_results = collect_rows(
        personal_data_scan(
            spark, write_raw_tables(tmp_path, {"bike_maintenance_logs": logs})
        )
    )
    assert len(scan_results) == 29
    assert [row for row in scan_results if any(row[3:])] == [
        ("bike_maintenance_logs", "issue_description", 9, 1, 4)
    ]
