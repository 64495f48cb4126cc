"""A Spark session tuned for this library's jobs. The library also works in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One feed or station can dominate a table, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a call site for every column expression triples the time spent on building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most stages repeat across queries and loop iterations, so reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("railweave")
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode, with partitions sized for small datasets."""
    return create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            **(options or {}),
        }
    )
