"""End-to-end tests for reports on empty tables, JVM-only query plans and the CLI."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from spokehouse.llm import queries
from spokehouse.llm.__main__ import main
from spokehouse.llm.corpus import read_table
from tests.llm.support import create_documents_df, write_corpus

JVM_ONLY_QUERIES = [
    queries.personal_data_spans,
    queries.shard_manifest,
    queries.document_quality,
    queries.page_verdicts,
]


@pytest.mark.parametrize("query", [*JVM_ONLY_QUERIES])
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_jvm_only_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        result_df = query(spark, small_dir)
    for df in (result_df, *(call.args[1] for call in writer_spy.call_args_list)):
        assert not re.search(
            "Python|InArrow|Pandas|Cartesian|NestedLoop",
            df._jdf.queryExecution().executedPlan().toString(),
        )


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["shard_manifest", small_dir, str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_table(spark, small_dir, "documents").count()
    )
