"""SparkSession builder with defaults tuned for this library. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Intermediate results are checkpointed, so compress them and let Spark clean up unreferenced checkpoints.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this bytecode size, and casting CSV exports generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Enlarge the codegen cache: a report runs hundreds of small stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("placewise").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
