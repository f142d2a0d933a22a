"""Tests for checkpointing steps so that completed work is not recomputed after a job restart."""

from __future__ import annotations

from unittest import mock

import pytest

from spokehouse.llm.progress import CheckpointStore
from tests.support import InjectedFailure, assert_same_rows, crash_on_publish


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "input.txt"
    path.write_text("first")
    return path


@pytest.fixture
def start(spark, tmp_path, source):
    return lambda: CheckpointStore(spark, str(tmp_path / "work"), [str(source)])


@pytest.mark.parametrize("was_recorded", [False, True])
def test_interrupted_step_reruns_only_if_uncommitted(spark, start, was_recorded):
    compute = mock.Mock(side_effect=spark.range)
    with crash_on_publish(after=was_recorded), pytest.raises(InjectedFailure):
        start().step("numbers", compute, 3)
    store = start()
    assert_same_rows(store.step("numbers", compute, 3), [(0,), (1,), (2,)])
    assert compute.call_count == (1 if was_recorded else 2)
    assert store.rows == {"numbers": 3}


def test_resume_fails_if_input_changed(spark, start, source):
    start().step("numbers", spark.range, 0)
    source.write_text("second")
    with pytest.raises(ValueError, match="other input"):
        start().step("numbers", spark.range, 0)


def test_rejects_checkpoint_dir_inside_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        CheckpointStore(spark, str(tmp_path / "work"), [str(tmp_path)])
