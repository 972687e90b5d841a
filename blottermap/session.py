"""SparkSession setup for the CLI.

Library functions accept any session. They set only its checkpoint directory, and only if none is configured.
"""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share much of their generated code, especially the spatial join. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("blottermap").config(
        map=SPARK_CONFIG | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
