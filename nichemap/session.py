"""SparkSession factory and default configuration for nichemap jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run on an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Only ASCII is ever lower-cased, and ICU takes seconds to load in every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Configure master, memory and partitions via `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName("nichemap")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
