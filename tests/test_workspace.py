"""Tests for intermediate results and session settings."""

from types import SimpleNamespace

import pytest

from tillbook.session import default_settings
from tillbook.workspace import (
    CHECKPOINT_SETTING,
    collect_bounded,
    get_shared_folder,
    materialize,
)


def make_session_stub(master: str, settings: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_session_stub("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    root = get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(root in file for file in files)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
