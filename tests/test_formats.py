"""Tests for CSV and Parquet I/O, verified against the Python and Arrow readers. All data is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokehouse.session import temporary_settings
from spokehouse.sources import conversion, exports
from spokehouse.sources import csv as spark_csv
from spokehouse.sources.csv_files import CsvFiles
from spokehouse.sources.csv_rejects import load_with_rejects
from spokehouse.sources.parquet import (
    parquet_export,
    parquet_scan,
    parquet_scan_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    get_largest_task_share,
    collect_rows,
)

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "end\\",
    '\\"',
    " pad ",
    "#x",
    "NA",
    "é😀",
]
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "100",
}


def write_csv_folder(tmp_path: Path, **contents: str | bytes) -> str:
    folder = tmp_path / "input [é] 100%"
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (text, number, text)
        for number, text in enumerate([*EDGE_CASE_TEXTS, "x" * 50_000, "", None])
    ]
    df = create_df(spark, rows, "first string, n int, last string").repartition(2)
    spark_csv.csv_export(df, str(tmp_path))
    round_trip_df = spark_csv.csv_round_trip(df, str(tmp_path))

    exported_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["first", "n", "last"]
        exported_rows += records
    assert_same_rows(
        exported_rows,
        [(text or "", str(number), text or "") for text, number, _ in rows],
    )
    assert_same_rows(
        round_trip_df,
        [(text or None, number, text or None) for text, number, _ in rows],
    )


@pytest.mark.parametrize(
    ("rows", "schema"),
    [
        ([(None,), ("a",), (" ",)], "only string"),
        ([(None,), (1,)], "only int"),
        (
            [(None, None), (datetime(2024, 3, 31, 2, 30, 0, 123_456), 0.1)],
            "time timestamp_ntz, x double",
        ),
        ([], "a string, b int"),
    ],
)
def test_round_trip_preserves_null_rows_and_microseconds(spark, tmp_path, rows, schema):
    assert_same_rows(
        spark_csv.csv_round_trip(create_df(spark, rows, schema), str(tmp_path)), rows
    )


@pytest.mark.parametrize("export", [spark_csv.csv_export, parquet_export])
def test_exports_do_not_overwrite_unrelated_files(spark, tmp_path, export):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            export(spark.range(1), str(target))
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize(
    "scan", [spark_csv.csv_scan, spark_csv.csv_scan_any_encoding, parquet_scan]
)
def test_scans_fail_on_missing_path(spark, tmp_path, scan):
    with pytest.raises(FileNotFoundError):
        scan(spark, str(tmp_path / "absent"))


def test_schema_inference_uses_all_rows(spark, tmp_path):
    header = "id,huge,sci,na,day,void,blank\n"
    path = write_csv_folder(
        tmp_path,
        a=header + "9007199254740993,1,1,1,2024-01-01,,1\n" * 500,
        b=header + ' +7 ,9223372036854775808,-1.5e3,NA,,"", \n,1,NaN,1,,,1\n',
    )
    summary_df = spark_csv.describe_datasets(spark, {"t": path})
    assert [row[1:] for row in collect_rows(summary_df)] == [
        ("id", 1, "integer", 1),
        ("huge", 2, "float", 0),
        ("sci", 3, "float", 0),
        ("na", 4, "text", 0),
        ("day", 5, "text", 2),
        ("void", 6, "float", 502),
        ("blank", 7, "text", 0),
    ]
    assert {row.id for row in spark_csv.csv_scan(spark, path).collect()} == {
        9007199254740993,
        7,
        None,
    }


def test_missing_value_markers_are_read_as_null(spark, tmp_path):
    path = write_csv_folder(tmp_path, a="delay,carrier\nNA,AB\n5,n/a\n")
    assert collect_rows(spark_csv.csv_scan(spark, path, missing=["NA", "n/a"])) == [
        (None, "AB"),
        (5, None),
    ]


def test_encoding_is_detected_per_file(spark, tmp_path):
    path = write_csv_folder(
        tmp_path,
        marked="\ufeffcode,name\r\n01,Zoé\r\n",
        plain='code,name\n02,"Łe\nà"\n',
        late_accent=("code,name\n" + "03,a\n" * 3000 + "04,Zoé\n").encode("latin-1"),
        swapped="name,code\nZoé,05\n".encode("utf-8"),
        empty=b"",
    )
    with pytest.raises(Exception, match="header does not conform"):
        spark_csv.csv_scan_any_encoding(spark, path).collect()
    Path(path, "swapped.csv").write_text("code,name\n")
    assert_same_rows(
        spark_csv.csv_scan_any_encoding(spark, path, "encoding").distinct(),
        [
            ("01", "Zoé", "UTF-8"),
            ("02", "Łe\nà", "UTF-8"),
            ("03", "a", "ISO-8859-1"),
            ("04", "Zoé", "ISO-8859-1"),
        ],
    )


def build_csv_content(texts, line_terminator):
    content = io.StringIO()
    rows = [
        (number, text, text) for number, text in enumerate(texts * (300 // len(texts)))
    ]
    csv.writer(content, lineterminator=line_terminator).writerows(
        [("n", "text", "again"), *rows]
    )
    return content.getvalue() + line_terminator


EDGE_CASE_FILES = {
    "plain": (build_csv_content(['a "b"', "é"], "\n"), "utf-8"),
    "line breaks, marked, CRLF": (
        build_csv_content([*EDGE_CASE_TEXTS, "\n\n", "long\n" * 400, '"\n"'], "\r\n"),
        "utf-8-sig",
    ),
    "line breaks, Latin-1": (
        build_csv_content(["é\nà", "x", "n,text,again"], "\n"),
        "latin-1",
    ),
    "line breaks, all CRLF": (build_csv_content(["a\r\nb", "x"], "\r\n"), "utf-8"),
    "line breaks, CR": (build_csv_content(EDGE_CASE_TEXTS, "\r"), "utf-8"),
    "line breaks, mixed ends": (
        "n,text\n" + '1,"a\r\nb"\r\n2,b\r3,"c\rd"\n' * 200,
        "utf-8",
    ),
    "values of one space": ("only\n" + " \na\n" * 500, "utf-8"),
    "inches": ("n,text\n" + '1,wheel 26"\n' * 201, "utf-8"),
    "blank first line": ("\nn,text\n" + "1,a\n" * 500, "utf-8"),
    "CR": ("n,text\r" + '1,"a,b"\r' * 300, "utf-8"),
    "mixed ends": ("n,text\n" + "1,a\r\n2,b\n3,c\r\r" * 200, "utf-8"),
}


@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_scan_matches_python_csv_reader_regardless_of_split_size(spark, tmp_path, name):
    content, encoding = EDGE_CASE_FILES[name]
    _header, *rows = filter(None, csv.reader(io.StringIO(content, newline="")))
    path = write_csv_folder(tmp_path, data=content.encode(encoding))
    scan = (
        spark_csv.csv_scan_any_encoding
        if encoding == "latin-1"
        else spark_csv.csv_scan_text
    )
    assert_same_rows(scan(spark, path), rows)
    with temporary_settings(spark, SMALL_SPLIT_CONF):
        source = CsvFiles.open_any_encoding(spark, path)
        assert_same_rows(source.table(), rows)
        assert_same_rows(source.records(), [(row,) for row in rows])
        if not name.startswith(("line breaks", "values of")):
            assert get_largest_task_share(source.table()) < 0.4


def test_load_pads_short_records_and_quarantines_invalid_records(spark, tmp_path):
    source = write_csv_folder(
        tmp_path,
        a='id,town,amount\r01,"Évry",1.5\n\n02\r\n03,NA,"12,50"\n04,,x,,more\n05,"",\n',
    )
    for _ in range(2):
        load_result = load_with_rejects(
            spark, source, str(tmp_path / "out"), {"amount": "bad_amount"}
        )
    assert_same_rows(
        load_result.accepted,
        [
            ("01", "Évry", 1.5, "ok"),
            ("02", None, None, "padded"),
            ("05", None, None, "ok"),
        ],
    )
    assert_same_rows(
        load_result.rejected,
        [
            ("03", "NA", None, "bad_amount", "12,50", ["03", "NA", "12,50"]),
            ("04", None, None, "extra_fields", None, ["04", None, "x", None, "more"]),
        ],
    )
    expected_counts = [
        ("ok", True, 2),
        ("padded", True, 1),
        ("bad_amount", False, 1),
        ("extra_fields", False, 1),
    ]
    assert_same_rows(load_result.counts(), expected_counts)


def test_scan_reads_mixed_file_sizes_without_merging_records_on_unescaped_quotes(
    spark, tmp_path
):
    path = write_csv_folder(
        tmp_path,
        spanning="n,text\n" + '1,"a\nb"\n' * 900,
        stray="n,text\n" + '2,a 26" wheel\n' * 900,
        small="n,text\n3,c",
    )
    with temporary_settings(spark, SMALL_SPLIT_CONF):
        assert_same_rows(
            spark_csv.csv_scan(spark, path),
            [(1, "a\nb"), (2, 'a 26" wheel')] * 900 + [(3, "c")],
        )


def test_scan_fails_on_header_mismatch_in_large_file(spark, tmp_path):
    path = write_csv_folder(
        tmp_path, a="n,text\n" + '1,"a\nb"\n' * 900, b="text,n\n" + '"a\nb",1\n' * 900
    )
    with temporary_settings(spark, SMALL_SPLIT_CONF), pytest.raises(
        Exception, match="header does not conform"
    ):
        spark_csv.csv_scan_text(spark, path).collect()


@pytest.mark.parametrize("longer", ["windows", "unix"])
def test_line_endings_may_differ_between_files(spark, tmp_path, longer):
    contents = {"windows": "n,text\r\n1,a\r\n", "unix": "n,text\n1,a\n"}
    contents[longer] += contents[longer].splitlines(keepends=True)[1] * 8
    assert (
        collect_rows(spark_csv.csv_scan(spark, write_csv_folder(tmp_path, **contents)))
        == [(1, "a")] * 10
    )


def test_unnamed_and_duplicate_columns_get_unique_names(spark, tmp_path):
    df = spark_csv.csv_scan(spark, write_csv_folder(tmp_path, a=",a.b,A.b\n0,x,y\n"))
    assert (df.columns, collect_rows(df)) == (["_1", "a.b", "A.b_3"], [(0, "x", "y")])


def test_conversion_preserves_all_rows_for_each_codec(spark, tmp_path):
    source = write_csv_folder(tmp_path, a="id,time\n1, 10:00 \n1, 10:00 \n,\n")
    out_dir = tmp_path / "out"
    conversion.csv_to_parquet(spark, source, str(out_dir))
    converted_df = conversion.csv_to_parquet(spark, source, str(out_dir))
    rows = [(1, " 10:00 "), (1, " 10:00 "), (None, None)]
    assert_same_rows(
        converted_df, [(codec, *row) for codec in conversion.CODECS for row in rows]
    )
    for codec in conversion.CODECS:
        actual_codecs = {
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in (out_dir / codec).glob("*.parquet")
        }
        assert actual_codecs == {codec.upper()}


def test_conversion_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        conversion.csv_to_parquet(
            spark, write_csv_folder(tmp_path, a="id\n1\n"), str(tmp_path)
        )


def test_column_scans_prune_unselected_columns(spark, tmp_path):
    df = create_df(
        spark,
        [(1, 2, "a", "b"), (None, 3, None, "c")],
        "n bigint, m bigint, s string, t string",
    )
    paths = {
        name: output.path
        for name, output in conversion.write_in_formats(
            df, str(tmp_path), ["csv", "zstd"]
        ).items()
    }
    combined_df = conversion.scan_string_and_numeric_columns(
        spark, paths["csv"], {"zstd": paths["zstd"]}
    )
    assert_same_rows(
        combined_df,
        [(name, *row) for name in paths for row in [("a", 1), (None, None)]],
    )
    for scan_df in (
        combined_df,
        spark_csv.csv_scan_columns(spark, paths["csv"], ["s", "n"]),
        parquet_scan_columns(spark, paths["zstd"], ["s", "n"]),
    ):
        read_schemas = {
            line.split("ReadSchema: ")[1]
            for line in get_final_plan(scan_df).splitlines()
            if "ReadSchema" in line
        }
        assert read_schemas and read_schemas <= {
            "struct<n:bigint,s:string>",
            "struct<n:string,s:string>",
        }


@pytest.mark.parametrize("raw_dir", ["awkward", "empty"], indirect=True)
def test_storage_report_matches_data_file_sizes(spark, raw_dir, tmp_path):
    report_df = exports.storage_report(spark, raw_dir, out_dir=str(tmp_path))
    row_count = pq.read_metadata(Path(raw_dir, "bike_rentals.parquet")).num_rows
    sizes = {
        folder.name: sum(path.stat().st_size for path in folder.glob("part-*"))
        for folder in tmp_path.iterdir()
    }
    expected = [
        (
            name,
            row_count,
            size,
            round(size / 1e6, 2),
            round(100 - 100 * size / sizes["csv"], 2),
        )
        for name, size in sizes.items()
    ]
    assert len(expected) == 4
    assert_same_rows(report_df, expected)
