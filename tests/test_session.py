"""Intermediate results are written to a directory shared by all executors."""

import pytest

from keytrail.session import many_files, materialize, scratch_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
REJECT_CORE_CONFS_KEY = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_materialize_uses_configured_checkpoint_dir(spark, setting, tmp_path):
    setting(REJECT_CORE_CONFS_KEY, "false")
    setting(CHECKPOINT_DIR_KEY, str(tmp_path))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_checkpoint_dir(spark, setting, monkeypatch):
    setting(REJECT_CORE_CONFS_KEY, "false")
    setting(CHECKPOINT_DIR_KEY, None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(spark, "work")


def test_many_files_restores_config_on_exit(spark, setting):
    user_conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    setting(user_conf_key, "3m")
    original_conf = spark.conf.getAll
    with many_files(spark), many_files(spark):
        assert (
            spark.conf.get(user_conf_key) == "3m" and spark.conf.getAll != original_conf
        )
    assert spark.conf.getAll == original_conf
