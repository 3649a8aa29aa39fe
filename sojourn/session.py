"""Spark session configuration for running jobs from the command line.

The jobs work in any session, and no result depends on these settings. Cluster configuration,
such as the master, memory and shuffle partitions, is left to ``spark-submit``.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default encoding, this one has statistics, enabling timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job run or micro-batch has more codegen stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Scheduled jobs do not need the Spark UI; the event log has the same metrics.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "sojourn") -> SparkSession.Builder:
    """Return a session builder with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
