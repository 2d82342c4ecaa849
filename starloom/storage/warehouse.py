"""The folder layout of a warehouse."""

import logging
from functools import cached_property

from pyspark.sql import SparkSession

from starloom.model.tables import StoredTable, Table
from starloom.runtime.files import Folder, TemporaryFolder
from starloom.runtime.scratch import get_shared_folder
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import BatchStore
from starloom.storage.erasures import ERASED_IDS, ErasureRegister
from starloom.storage.keyed_table import KeyedTable
from starloom.storage.stage import Stage

logger = logging.getLogger(__name__)


class Warehouse:
    """All data persisted by the jobs, under one root folder on shared storage.

    Jobs that use the same folder share state. If no folder is given, a temporary warehouse is
    created under the cluster's shared checkpoint folder. It contains PII like any other warehouse,
    so it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.trial_folder = None
        if folder is None:
            self.trial_folder = TemporaryFolder(
                spark, get_shared_folder(spark), "warehouse"
            )
            folder = self.trial_folder.path
            logger.info(
                "no warehouse is named; using %s until the application ends", folder
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.erasures = ErasureRegister(
            spark, f"{self.folder}/tables/{ERASED_IDS.name}"
        )

    def exists(self) -> bool:
        """Return whether the warehouse contains staged data or tables."""
        folder = Folder(self.spark, self.folder)
        return folder.exists("stage") or folder.exists("tables")

    @cached_property
    def stage(self) -> Stage:
        """The staging area."""
        return Stage(self.spark, self.folder, self.erasures.screen)

    def table(self, declaration: StoredTable) -> KeyedTable:
        """Return a dimension, fact, replica or other table with one row per key."""
        path = f"{self.folder}/tables/{declaration.name}"
        return KeyedTable(self.spark, path, declaration, self.erasures.screen)

    def quarantine(self, declaration: Table) -> BatchStore:
        """Return the quarantine store for one kind of rejected rows."""
        path = f"{self.folder}/quarantine/{declaration.name}"
        return BatchStore(self.spark, path, self.erasures.screen)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.folder}/streams/{name}"


def open_source(spark: SparkSession, folder: str) -> Source:
    """Open the folder's staging area if it has one, otherwise its Parquet source tables."""
    has_stage = Folder(spark, folder).exists("stage")
    return Warehouse(spark, folder).stage if has_stage else ParquetSource(spark, folder)
