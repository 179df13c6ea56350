"""Test the shared folder, driver collect limits and concurrent actions."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from wikilake.session import (
    collect_small,
    run_concurrently,
    materialize,
    get_shared_folder,
)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialize_reads_back_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    folder = get_shared_folder(spark).removeprefix("file:")
    assert {folder in path for path in materialized_df.inputFiles()} == {True}


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_small(spark.range(4), "things", limit=3)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
