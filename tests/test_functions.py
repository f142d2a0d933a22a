"""Tests for column expressions against known values and the standard library. All keys and phone numbers are synthetic."""

from __future__ import annotations

import contextlib
import hashlib
import hmac
import math
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.functions import crypto, geo, masking, numeric, temporal, text
from tests.support import create_df

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, data_types, inputs):
    """Apply a column expression to each input (a scalar or tuple) and return the results in order."""
    column_names = [f"c{i}" for i in range(len(data_types.split()))]
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_df(
        spark, rows, ", ".join(map(" ".join, zip(column_names, data_types.split())))
    )
    return [
        result
        for (result,) in df.select(expression(*map(F.col, column_names))).collect()
    ]


def check(spark, expression, data_types, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_types, cases)))
        == cases
    )


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    invalid_inputs = [
        None,
        "",
        "inconnu",
        "01/02/2023 10:00",
        "2023-02-30",
        "2023-02-01 24:00:00",
        "2023-02-01 10:00",
        "2023-2-1",
        "2023-02-01 10:00:00Z",
        "2023-02-01 10:00:00.1234567",
        "2023-02-01\n",
        "\t2023-02-01",
        "0000-01-01",
    ]
    valid_cases = {
        "2023-02-01": datetime(2023, 2, 1),
        " 2023-02-01T10:00:05.25 ": datetime(2023, 2, 1, 10, 0, 5, 250_000),
        "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
    }
    check(
        spark,
        temporal.parse_time,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_time_matches_python_on_fuzzed_timestamps(spark):
    """Fuzz the parser by replacing characters in a valid timestamp and in non-ISO variants of the same length."""
    rng, fuzzed_inputs = random.Random(0), []
    for _ in range(30_000):
        characters = list(
            rng.choice(
                ["2023-11-12 10:21:30", "2023-11-1 1:1:1+1:3", "2023-11-12 1:2:3.45"]
            )
        )
        for _ in range(rng.randrange(1, 4)):
            characters[rng.randrange(19)] = rng.choice("0129 T:-+.Z\t")
        fuzzed_inputs.append("".join(characters))

    def parse_with_python(candidate):
        with contextlib.suppress(ValueError):
            if re.fullmatch(
                r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)? *", candidate
            ):
                return datetime.fromisoformat(candidate.strip())

    check(
        spark,
        temporal.parse_time,
        "string",
        {candidate: parse_with_python(candidate) for candidate in fuzzed_inputs},
    )


def test_parse_mixed_date(spark):
    invalid_inputs = [
        None,
        "3/4/1990",
        "31/02/1990",
        "1985/03/04",
        " 1990-04-03",
        "1990-04-03\n",
        "1990-04-03 00:00:00",
    ]
    valid_cases = dict.fromkeys(["1990-04-03", "03/04/1990"], date(1990, 4, 3))
    check(
        spark,
        temporal.parse_mixed_date,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_written_year_extracts_year_without_parsing_date(spark):
    cases = {
        "1985/03/04": 1985,
        "31/02/1990": 1990,
        "19205": 1920,
        "3/4/1990": None,
        " 1990": None,
        None: None,
    }
    check(spark, temporal.written_year, "string", cases)


def test_durations_ignore_dst_transitions(spark):
    cases = {
        (
            datetime(2023, 3, 26, 1, 50),
            datetime(2023, 3, 26, 2, 10, 0, 1),
        ): 1_200_000_001,
        (datetime(2023, 10, 29, 1), datetime(2023, 10, 29, 4)): 3 * 3_600_000_000,
        (datetime(1, 1, 1), datetime.max): (datetime.max - datetime.min)
        // timedelta(microseconds=1),
    }
    check(spark, temporal.micros_between, "timestamp_ntz timestamp_ntz", cases)


def test_completed_years(spark):
    leap_day = date(2004, 2, 29)
    cases = {
        (leap_day, date(2014, 2, 28)): 9,
        (leap_day, date(2014, 3, 1)): 10,
        (leap_day, date(2024, 2, 29)): 20,
        (leap_day, leap_day): 0,
        (leap_day, date(2004, 2, 28)): None,
    }
    check(spark, temporal.completed_years, "date date", cases)


def test_parse_decimal(spark):
    invalid_inputs = [
        None,
        "",
        "45,75",
        "+4.8",
        "1e2",
        "1.2.3",
        "-",
        ".",
        " 1",
        "1\n",
        "12345678901",
    ]
    valid_cases = {
        "45.75": "45.75",
        "-1.5": "-1.5",
        "5.": "5",
        ".5": "0.5",
        "-0.000000005": "-0.00000001",
    }
    cases = {
        raw_value: Decimal(expected) for raw_value, expected in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(spark, numeric.parse_decimal, "string", cases)


def test_floor_to_multiple(spark):
    cases = {
        -3.0: -10.0,
        -0.1: -10.0,
        -10.0: -10.0,
        0.0: 0.0,
        9.999: 0.0,
        10.0: 10.0,
        1e300: 1e300,
        None: None,
    }
    check(spark, lambda value: numeric.floor_to_multiple(value, 10), "double", cases)


def test_quotient_rounds_half_up(spark):
    cases = {
        (486, 240): 2.03,
        (1005, 1000): 1.01,
        (1, 3): 0.33,
        (0, 5): 0.0,
        (1, 0): None,
        (2**62, 2**61): 2.0,
    }
    check(spark, numeric.quotient_to_hundredths, "bigint bigint", cases)


def test_normalise_label(spark):
    cases = {
        "E-Bike Pro": "Electrique",
        "électrique": "Électrique",
        "tout-TERRAIN": "Tout-Terrain",
        " vélo d'artisan_27X": " Vélo D'Artisan_27x",
        "": "",
        None: None,
    }
    check(
        spark,
        lambda label: text.normalise_label(label, {"e-bike": "Electrique"}),
        "string",
        cases,
    )


def test_email_and_phone_normalisation(spark):
    check(
        spark,
        text.comparable_email,
        "string",
        {" A@B.example ": "a@b.example", "inconnu": None, None: None},
    )
    cases = {
        "+33 0 11 22 33 44": "011223344",
        "00.11.22.33.44": "011223344",
        "00 00 00 00 00": None,
        "12345678": None,
    }
    check(spark, text.comparable_phone, "string", cases)


def test_great_circle(spark):
    pairs = [
        (45.0, 4.0, 45.0, 4.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances = evaluate_expression(
        spark, geo.great_circle_km, "double double double double", pairs
    )
    assert distances == [
        0,
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_hmac_matches_rfc_4231(spark, tmp_path):
    digest = "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    cases = {"what do ya want for nothing?": digest, None: None}
    check(spark, lambda value: crypto.hmac_sha256(value, "Jefe"), "string", cases)
    key_file = tmp_path / "key"
    key_file.write_text("Jefe")
    check(
        spark,
        lambda value: crypto.hmac_sha256(value, crypto.MountedKey(str(key_file))),
        "string",
        cases,
    )

    key_file.write_bytes(b"\xaa" * 131)
    digest = "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54"
    cases = {"Test Using Larger Than Block-Size Key - Hash Key First": digest}
    check(
        spark,
        lambda value: crypto.hmac_sha256(value, crypto.MountedKey(str(key_file))),
        "string",
        cases,
    )


@pytest.mark.parametrize("key_length", [1, 64, 65, 131])
@few_examples
@given(values=st.lists(st.text(), min_size=5))
def test_hmac_matches_standard_library(spark, key_length, values):
    key = bytes(range(key_length))
    expected = [hmac.digest(key, value.encode(), "sha256").hex() for value in values]
    assert (
        evaluate_expression(
            spark, lambda value: crypto.hmac_sha256(value, key), "string", values
        )
        == expected
    )


@pytest.mark.parametrize("key", [None, "", b""])
def test_hmac_rejects_missing_key(spark, key):
    with pytest.raises(ValueError, match="key is required"):
        crypto.hmac_sha256(F.lit("x"), key)


@few_examples
@given(values=st.lists(st.text(), min_size=5))
def test_text_seed_is_low_32_bits_of_sha256(spark, values):
    expected = [
        int.from_bytes(hashlib.sha256(value.encode()).digest()[-4:]) for value in values
    ]
    assert evaluate_expression(spark, crypto.text_seed, "string", values) == expected


def test_hide_digits(spark):
    cases = {
        "00 11 22 33 44": "XX XX XX XX 44",
        "+33 (0)0.12-34": "+XX (X)X.XX-34",
        "００１２": "XX１２",
    }
    check(
        spark,
        masking.hide_digits,
        "string",
        cases | {value: value for value in ["7", "12", "inconnu", "", None]},
    )
    check(
        spark,
        lambda phone: masking.hide_digits(phone, keep=0),
        "string",
        {"1-2": "X-X"},
    )


@few_examples
@given(phones=st.lists(st.text("0159５٣ .+\nX²"), min_size=10))
def test_hide_digits_preserves_format_and_is_idempotent(spark, phones):
    masked_phones = evaluate_expression(spark, masking.hide_digits, "string", phones)
    for phone, masked_phone in zip(phones, masked_phones):
        masked_indices = [
            i
            for i, character in enumerate(phone)
            if unicodedata.category(character) == "Nd"
        ][:-2]
        assert masked_phone == "".join(
            "X" if i in masked_indices else character
            for i, character in enumerate(phone)
        )
    assert (
        evaluate_expression(spark, masking.hide_digits, "string", masked_phones)
        == masked_phones
    )


def test_generalise_location(spark):
    cases = {
        ("69001", "Lyon"): "69",
        ("01000", None): "01",
        ("7500", " paris "): "REG_P",
        ("69001\n", "\t\u00a0écluzay"): "REG_É",
        (None, " \u00a0"): "REG_INCONNU",
        (None, None): "REG_INCONNU",
    }
    check(
        spark,
        lambda postal_code, city: masking.generalise_location([postal_code], [city]),
        "string string",
        cases,
    )
