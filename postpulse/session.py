"""SparkSession setup for the CLI.

The library itself works with any session: results do not depend on the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job that trains, scores and publishes exceeds the default of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("postpulse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_OPTIONS, **(options or {})}).getOrCreate()
