"""Test that the library uses the cluster's shared directory and leaves the caller's session unchanged."""

from types import SimpleNamespace

import pytest

from tillhouse.plans.revenue import stream_running_revenue
from tillhouse.session import CHECKPOINT_DIR_KEY, new_scratch_path


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_job_restores_session_config_and_stops_streams(spark, awkward_dir):
    original_conf = spark.conf.getAll
    stream_running_revenue(spark, awkward_dir)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
