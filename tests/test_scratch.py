"""Tests for checkpoint directory resolution, materialization and scratch directory cleanup."""

from __future__ import annotations

from unittest import mock

import pytest

from spokehouse.sources import files
from spokehouse.sources.scratch import ScratchDir, materialize, get_checkpoint_dir


def make_mock_session(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir_unchanged():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))


def test_materialized_df_reads_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = files.qualify_path(spark, get_checkpoint_dir(spark))
    assert materialized_df.count() == 5
    assert all(
        files.qualify_path(spark, path).startswith(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_cleanup_removes_only_its_own_path(spark):
    other_scratch = ScratchDir(spark)
    with ScratchDir(spark) as scratch:
        scratch.store(spark.range(1))
    assert not files.exists(spark, scratch.path)
    assert files.exists(spark, other_scratch.path)
