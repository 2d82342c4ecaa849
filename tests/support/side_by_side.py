"""A pytest hook that runs test modules in parallel processes, each with its own Spark session.

The test tables are tiny, so single-threaded query planning dominates the runtime. TEST_PROCESSES
sets the number of processes; with 1, or when few modules are selected, pytest runs serially.
"""

import multiprocessing
import os
from itertools import chain, groupby, pairwise
from multiprocessing.connection import wait

from _pytest.runner import runtestprotocol


def pytest_runtestloop(session):
    """Distribute test modules across worker processes and log their reports as they arrive."""
    config = session.config
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    n_processes = int(os.environ.get("TEST_PROCESSES", min(os.cpu_count() // 2, 4)))
    use_default_loop = (
        session.testsfailed
        or config.option.collectonly
        or config.getoption("usepdb", False)
    )
    if (
        use_default_loop
        or not hasattr(os, "fork")
        or not 1 < n_processes < len(modules)
    ):
        return None

    # The base temp directory is cleared on first access, so initialize it before forking.
    config._tmp_path_factory.getbasetemp()
    context = multiprocessing.get_context("fork")
    modules.sort(key=len, reverse=True)
    taken, workers = context.Value("i"), {}
    for _ in range(n_processes):
        receiver, sender = context.Pipe(duplex=False)
        workers[receiver] = context.Process(
            target=_run_worker, args=(config, modules, taken, sender)
        )
        workers[receiver].start()
        sender.close()

    remaining_tests = len(session.items)
    for data in _receive_reports(workers):
        report = config.hook.pytest_report_from_serializable(config=config, data=data)
        config.hook.pytest_runtest_logreport(report=report)
        remaining_tests -= report.when == "teardown"
        if session.shouldfail:
            taken.value = len(modules)
    if remaining_tests:
        session.shouldfail = (
            session.shouldfail or f"a process died before {remaining_tests} tests"
        )
        raise session.Failed(session.shouldfail)
    return True


def _receive_reports(workers):
    while workers:
        for receiver in wait(workers):
            try:
                yield receiver.recv()
            except EOFError:
                workers.pop(receiver).join()


def _run_worker(config, modules, taken, sender):
    def claim_next_module():
        with taken.get_lock():
            taken.value += 1
            return modules[taken.value - 1] if taken.value <= len(modules) else None

    capture = config.pluginmanager.getplugin("capturemanager")
    capture.stop_global_capturing()
    capture.start_global_capturing()
    for item, next_item in pairwise(
        chain(chain.from_iterable(iter(claim_next_module, None)), [None])
    ):
        for report in runtestprotocol(item, log=False, nextitem=next_item):
            sender.send(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )
