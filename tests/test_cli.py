"""End-to-end CLI tests. The customer data and secret key are synthetic."""

from __future__ import annotations

import json
import shutil
import uuid
from pathlib import Path

import pytest

from spokehouse.cli import SECRET_KEY_ENV_VAR, main
from spokehouse.privacy.roles import read_view_as_role
from spokehouse.reports import REPORTS
from tests.support import write_raw_tables


def run_cli(*arguments):
    main([str(argument) for argument in arguments])


def test_reports_command_lists_all_reports_with_descriptions(capsys):
    run_cli("reports")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(REPORTS)


@pytest.mark.parametrize(
    "arguments",
    [
        "refresh raw",
        "release in out",
        "report top_cities",
        "report top_cities --database typo",
        "report anomaly_report --database d",
        "stream conversions a b",
    ],
)
def test_exits_with_error_on_missing_target_key_or_source(
    spark, monkeypatch, arguments
):
    monkeypatch.delenv(SECRET_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        run_cli(*arguments.split())
    assert exc_info.value.code


def test_release_quarantines_invalid_amount_without_failing(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "clients.csv"
    source.write_text('id_client,montant_achat\n01,5\n02,"12,50"\n')
    monkeypatch.setenv(SECRET_KEY_ENV_VAR, "cli-test-key")
    run_cli("release", source, tmp_path / "protected", "--load-dir", tmp_path / "load")
    assert [
        row.id_client
        for row in spark.read.csv(str(tmp_path / "protected"), header=True).collect()
    ] == ["01"]
    assert [
        row.bad_value
        for row in spark.read.parquet(str(tmp_path / "load" / "rejected")).collect()
    ] == ["12,50"]


def test_republish_revokes_access_removed_from_policy(
    spark, tmp_path, monkeypatch, capsys
):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        {"customer_records": [("01", "Exemple", *[None] * 4, "Lyon", 5.0)]},
    )
    policy_file = tmp_path / "policy.json"
    monkeypatch.setenv(SECRET_KEY_ENV_VAR, "cli-test-key")
    for columns_by_role in (
        {"support": ["nom"], "sales": ["nom", "ville"]},
        {"sales": ["ville"]},
    ):
        policy_file.write_text(json.dumps({"grants": {}, "columns": columns_by_role}))
        run_cli(
            "republish", raw_dir, policy_file, tmp_path / "gold", tmp_path / "views"
        )
    assert "|support|true|1|0|NULL|" in capsys.readouterr().out.replace(" ", "")
    assert sorted(path.read_text() for path in (tmp_path / "views").rglob("*.csv")) == [
        "ville\nLyon\n",
        "withdrawn\n",
    ]
    assert read_view_as_role(
        spark, str(tmp_path / "views"), "sales", columns_by_role
    ).columns == ["ville"]
    with pytest.raises(PermissionError):
        read_view_as_role(spark, str(tmp_path / "views"), "support", columns_by_role)


def test_release_with_role_views_and_convert(spark, tmp_path, capsys):
    source = tmp_path / "clients.csv"
    key_file = tmp_path / "key"
    source.write_text("id_client,nom,ville,montant_achat\n01,Exemple,Lyon,5\n")
    key_file.write_text("cli-test-key\n")
    options = [
        "--key-file",
        key_file,
        "--role-views",
        tmp_path / "roles",
        "--preview",
        "Analyste_Marketing",
    ]
    run_cli("release", source, tmp_path / "protected", *options)
    stdout = capsys.readouterr().out
    assert "REG_L" in stdout and "Exemple" not in stdout
    assert len(list((tmp_path / "roles").iterdir())) == 3

    run_cli("convert", source, tmp_path / "parquet", "--codecs", "zstd", "--time-reads")
    stdout = capsys.readouterr().out
    assert "reduction_pct" in stdout and stdout.count("nom and id_client") == 2
    assert [folder.name for folder in (tmp_path / "parquet").iterdir()] == ["zstd"]
