"""Tests for scratch storage, which must be accessible to all executors."""

from types import SimpleNamespace

import pytest

from floodgauge import filesystem
from floodgauge.session import session_settings
from floodgauge.workspace import (
    CHECKPOINT_SETTING,
    new_folder,
    store_pass,
    temporary_passes,
)


def make_fake_cluster_session(settings):
    """Return a stub YARN session with only the attributes the workspace module uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_new_folders_are_unique_and_under_checkpoint_dir():
    spark = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = new_folder(spark, "job")
    second = new_folder(spark, "job")
    assert first != second and first.startswith("hdfs:///shared/floodgauge/job-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_new_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_folder(make_fake_cluster_session({}), "job")


def test_temporary_passes_deletes_only_files_created_in_its_scope(spark):
    def write_pass_file():
        return store_pass(spark.range(0, 3, 1, 1)).inputFiles()[0]

    files = [write_pass_file()]
    with temporary_passes(spark):
        files.append(write_pass_file())
        with pytest.raises(KeyError), temporary_passes(spark):
            files.append(write_pass_file())
            raise KeyError
        assert [filesystem.exists(spark, file) for file in files] == [True, True, False]
    assert [filesystem.exists(spark, file) for file in files] == [True, False, False]


def test_scoped_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.floodgauge.unused": "on"}
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(KeyError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == original_values
