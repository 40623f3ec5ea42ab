"""Spark session configuration tuned for these jobs.

Results do not depend on these settings, so the library also runs in an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A skewed key can account for a third of a table, so splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing ten years of monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Avoid recompilation: one refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Late data is never dropped, so streaming state is never evicted and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with `SETTINGS`, overridden by `settings`."""
    builder = SparkSession.builder.appName("backsight").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
