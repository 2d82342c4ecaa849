"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate
    size statistics. The files are kept until the enclosing :func:`scratch_scope` exits, or until
    the application ends if there is no scope.
    """
    return _write_and_reload(df, _scope_folder.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialized inside the ``with`` block when it exits.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    parent_scope_folder = _scope_folder.get()
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield lambda df: _write_and_reload(df, parent_scope_folder)
    finally:
        _scope_folder.reset(token)
        folder.discard()


def _write_and_reload(df: DataFrame, folder: TemporaryFolder | None) -> DataFrame:
    spark = df.sparkSession
    path = (folder or _get_application_folder(spark)).url(uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent)
    return _application_folders[cache_key]
