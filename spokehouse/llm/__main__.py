"""Run one corpus report: ``python -m spokehouse.llm REPORT FOLDER OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokehouse.llm import queries
from spokehouse.session import build_session
from spokehouse.sources import files
from spokehouse.sources.parquet import parquet_export

REPORTS = (
    queries.document_languages,
    queries.page_verdicts,
    queries.document_licenses,
    queries.personal_data_spans,
    queries.document_toxicity,
    queries.near_duplicate_components,
    queries.shard_manifest,
    queries.document_quality,
    queries.benchmark_contamination,
    queries.packing_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named report as Parquet."""
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m spokehouse.llm", description="Reports on a text corpus."
    )
    parser.add_argument("report", choices=list(reports_by_name))
    parser.add_argument("folder", help="folder of the corpus tables")
    parser.add_argument(
        "out", help="where to write the result, replacing an earlier one"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    files.require_disjoint_paths(spark, args.folder, args.out)
    parquet_export(reports_by_name[args.report](spark, args.folder), args.out)


if __name__ == "__main__":
    main()
