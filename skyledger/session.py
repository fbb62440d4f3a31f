"""SparkSession factory shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs dozens of small query plans, many repeatedly, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds JARs to its session, and a per-session class loader slows codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("skyledger").config(map=settings).getOrCreate()
