"""Helpers for injecting crashes and shuffle file loss, and for recording a job's reads and writes."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from starloom.runtime.files import Folder


@contextmanager
def dies_before_commit(place, after=0):
    """Inject and expect a crash at a commit to the table or store whose path contains ``place``.

    The first ``after`` matching commits succeed. The crash occurs after the data files are written.
    """
    create_text, committed = Folder.create_text, []

    def create_text_or_fail(folder, name, text):
        if f"/{place}/" in folder.url(name):
            if len(committed) >= after:
                raise OSError("simulated crash")
            committed.append(name)
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def losing_shuffle_files(spark):
    """Simulate losing the worker that holds all shuffle files, once during each Spark job.

    Fails unless Spark had to recompute some of the block's work.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, affected_job_ids = Event(), set()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                context.dagScheduler().workerRemoved("worker", host, "simulated loss")

    def has_recomputed_stages(job):
        # With adaptive query execution, a job with no failures runs a single stage exactly once.
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        return (
            sum(
                stage.currentAttemptId + 1
                for stage in stages
                if stage.numCompletedTasks
            )
            > 1
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert any(
        map(
            has_recomputed_stages,
            filter(None, map(tracker.getJobInfo, affected_job_ids)),
        )
    )


@contextmanager
def recorded_writes(spark):
    """Record the output ``path`` and planned file ``scans`` of every Parquet write in the block."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path, **options):
        # Plan strings are rendered using the config of the thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        writes.append(SimpleNamespace(path=path, scans=scans))
        original_write(writer, path, **options)

    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        with patch.object(DataFrameWriter, "parquet", record_write):
            yield writes
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
