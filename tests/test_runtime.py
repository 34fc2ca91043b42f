"""Tests for temporary and checkpoint directories, and for concurrent actions."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from shelfmill import runtime


def session_without_shared_folder(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_temp_dirs_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = runtime.materialize(spark.range(3))
    assert runtime.new_temp_dir(spark, "x").startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_shared_folder("yarn"))


def test_local_mode_creates_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    runtime.get_shared_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_concurrent_actions_inherit_job_properties_and_propagate_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = runtime.run_concurrently(
        spark, lambda: sc.getLocalProperty("owner"), lambda: 2
    )
    assert results == ["nightly", 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
