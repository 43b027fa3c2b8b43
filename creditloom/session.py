"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    # Unattended jobs don't need the Spark UI or Python call-site capture for column expressions.
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One extract or micro-batch generates more classes than the default codegen cache size (100).
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied unless the cluster or the command line already sets them.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_MAX_THREADS = 8


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one in Spark's configuration."""
    builder = SparkSession.builder.appName("creditloom")
    builder = builder.config(map=_STARTUP_CONFIG | (settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item in a thread pool, so independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
