"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Capturing the Python call site of every column expression makes wide plans several times slower to build.
# A catch-all patient ID skews joins, and splitting its partition is worth an extra shuffle.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """The application's session. Master, sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName("vitalstrata")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
