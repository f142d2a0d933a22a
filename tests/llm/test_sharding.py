"""Tests for sharding with a Feistel permutation, which must be bijective, invertible, deterministic and well mixed."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.crosscheck import crosscheck_sql
from spokehouse.llm import queries
from spokehouse.llm.numbering import number_rows
from spokehouse.llm.sharding import Permutation, assign_shards, write_shards
from spokehouse.session import temporary_settings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("size", [1, 2, 5, 100, 101, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_rows(
            permuted_df.withColumn("back", permutation.backward(F.col("position")))
        )
    )
    assert sorted(positions) == list(range(size))
    assert restored_ids == ids
    assert size < 1000 or abs(np.corrcoef(ids, positions)[0, 1]) < 0.06


def test_manifest_fills_forty_shards_without_gaps(spark, tmp_path):
    rows = [
        *((doc_id, generate_text(3, doc_id % 7)) for doc_id in range(100)),
        *make_edge_case_rows(),
    ]
    actual = queries.shard_manifest(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (doc_id, len(data) + 16, zlib.crc32(data), "rows")
            for doc_id, data in encoded_docs
        ],
    )
    assert sorted(row.slot * 40 + row.shard for row in actual) == list(range(len(rows)))
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            [row[:2] for row in actual],
            connection.sql(crosscheck_sql("document_record_sizes")).fetchall(),
        )


def test_assignments_depend_on_seed_not_input_layout_and_match_written_files(
    spark, tmp_path
):
    rows = [(i % 50 or None, str(i % 70)) for i in range(400)]

    def collect_assignments(docs_df, seed):
        return Counter(
            collect_rows(
                assign_shards(docs_df, 3, seed).select(
                    "shard", "slot", "doc_id", "text"
                )
            )
        )

    expected = collect_assignments(create_documents_df(spark, rows), seed=1)
    assert collect_assignments(create_documents_df(spark, rows), seed=2) != expected
    reordered_df = (
        create_documents_df(spark, rows[::-1])
        .repartition(5)
        .withColumn("slot", F.lit(9))
    )
    write_shards(
        assign_shards(reordered_df, 3, seed=1), str(tmp_path / "out"), rows_per_file=50
    )
    for shard in range(3):
        texts = [
            text
            for assigned_shard, *_, text in sorted(expected)
            if assigned_shard == shard
        ]
        for first_slot in range(0, len(texts), 50):
            (path,) = (
                tmp_path / "out" / f"shard={shard}" / f"first_slot={first_slot}"
            ).glob("*.parquet")
            assert (
                pq.read_table(path)["text"].to_pylist()
                == texts[first_slot : first_slot + 50]
            )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_shards(
            assign_shards(spark.range(2000), 1, key="id"),
            str(tmp_path / "out"),
            rows_per_file=100,
        )
    task_ids = [
        path.name.split("-")[1] for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert len(task_ids) == 20 and len(set(task_ids)) >= 4


def test_identical_rows_are_numbered_by_multiple_tasks(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(0, 9000, 1, 8).select((F.col("id") * 0).alias("key")),
            [F.col("key")],
            "n",
        )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(9000))
    assert len(numbered_df.inputFiles()) >= 4
