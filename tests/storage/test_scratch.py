"""Tests for scratch space on shared storage and parallel Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope, get_shared_folder


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(file.is_relative_to(shared_dir) for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_parallel_failure_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
