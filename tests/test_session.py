"""Tests for intermediate result directories and for restoring session configuration."""

from unittest.mock import Mock

import pytest

from ridemeter.session import materialize, overriding, get_shared_dir, new_work_dir


def make_fake_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster. Its URIs are placeholders."""
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_results_are_stored_in_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir.removeprefix("file:") in spark.sparkContext.getCheckpointDir()


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert new_work_dir(session, "job").startswith("hdfs:///scratch/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_overridden_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.ridemeter.chunkRows": 5}
    with pytest.raises(RuntimeError), overriding(spark, overrides):
        raise RuntimeError
    assert spark.conf.getAll == original_conf
