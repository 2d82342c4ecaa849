"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LIBRARY_SETTINGS = {
    # Joins on potentially hot keys rely on adaptive execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache size of 100, so every pass and
    # micro-batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming queries run in cloned sessions, which cannot share the codegen cache if isolated.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE resends the full plan description to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with library defaults. An unset master defers to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**LIBRARY_SETTINGS, **(settings or {})}).getOrCreate()
