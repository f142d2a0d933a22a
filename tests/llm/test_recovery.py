"""Tests that reports with shuffles return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

import pytest

from spokehouse.llm import queries
from tests.support import assert_same_rows, losing_shuffle_output, collect_rows

QUERIES_WITH_SHUFFLE = [
    queries.document_languages,
    queries.page_verdicts,
    queries.personal_data_spans,
    queries.document_toxicity,
    queries.near_duplicate_components,
    queries.shard_manifest,
    queries.benchmark_contamination,
    queries.packing_manifest,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SHUFFLE)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, report):
    expected = collect_rows(report(spark, small_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(report(spark, small_dir), expected, tolerance=1e-5)
