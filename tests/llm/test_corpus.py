"""Tests for reading externally written corpus tables whose types and columns differ from the declared schema."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spokehouse.llm import queries
from spokehouse.llm.corpus import SCHEMAS, read_table
from tests.support import assert_same_rows


def test_casts_stored_types_and_fills_missing_columns_with_null(spark, tmp_path):
    source_tables = {
        "documents": {
            "doc_id": pa.array([1], pa.int16()),
            "Text": [b"a b"],
            "lang": [None],
            "score": [0.5],
        },
        "labels": {"doc_id": [1], "quality": [1], "toxic": [False]},
    }
    expected = {"documents": (1, "a b", None, None, None), "labels": (1, 1, 0)}
    for table, columns in source_tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{table}.parquet")
        df = read_table(spark, str(tmp_path), table)
        assert ", ".join(map(" ".join, df.dtypes)) == SCHEMAS[table]
        assert_same_rows(df, [expected[table]])


def test_supports_string_benchmark_item_ids(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["one two three"]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": ["q-2", "q-10"], "text": ["One, two", "two"]}),
        tmp_path / "benchmark.parquet",
    )
    digest = hashlib.sha256(b"q-10,q-2").hexdigest()
    assert_same_rows(
        queries.benchmark_contamination(spark, str(tmp_path)),
        [(1, 3, 2, 2, digest, True)],
    )


def test_empty_directory_returns_no_rows_and_missing_path_raises(spark, tmp_path):
    (tmp_path / "pages.parquet").mkdir()
    assert (
        read_table(spark, str(tmp_path), "pages").select("page_id", "url").collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "documents")
