"""Tests that salted joins and upserts stay correct when shuffle output is repeatedly lost."""

from __future__ import annotations
from spokehouse.plans.loads import gold_daily_activity
from spokehouse.sources.versioned import VersionedTable, partition_by_id_range
from tests.support import assert_same_rows, create_df, losing_shuffle_output


def test_upsert_does_not_drop_or_duplicate_rows_on_shuffle_loss(
    spark, tmp_path, as_if_huge
):
    schema, expected = "id bigint, batch int", {}
    table = VersionedTable(
        spark, str(tmp_path), schema, partition_by_id_range("id", 20)
    )
    with losing_shuffle_output(spark):
        for batch_id in (1, 2, 3):
            updates = dict.fromkeys(range(0, 200, batch_id + 1), batch_id)
            table.upsert(create_df(spark, updates.items(), schema), ["id"])
            expected |= updates
        assert_same_rows(table.read(), expected.items())
