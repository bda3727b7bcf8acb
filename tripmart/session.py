"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A build generates more classes than the default cache holds, and would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_CONFIG = {
    # Start with many shuffle partitions; AQE coalesces them to the advisory size.
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the spark-submit master, or locally with `local_cores` threads.

    Applies local or cluster partition defaults unless overridden by `options` or spark-submit.
    """
    builder = SparkSession.builder.appName("tripmart").config(map=_STARTUP_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.ui.showConsoleProgress", "false")
    spark = builder.config(map=dict(options or {})).getOrCreate()

    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "512k",
        # Listing years of daily partitions on local disk is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in (local_config if is_local(spark) else _CLUSTER_CONFIG).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
