"""Spark session configuration and concurrent execution of actions."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Keep the last value of a duplicate JSON key; otherwise the whole document fails to parse.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_DEFAULT_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few tasks, a key holding a third of the rows stays below the default threshold of 5x the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM won't JIT-compile larger methods, and whole-stage codegen for the parsers easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default, INT96, has no statistics for data skipping, and other tools read it without a time zone.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for any the user has not set."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _get_default_conf(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "farelake") -> SparkSession:
    """A configured session; master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return configure(builder.config("spark.sql.session.timeZone", "UTC").getOrCreate())


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run ``action`` concurrently for each name, so executors are not idle during a job's final stages."""
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def _get_default_conf(spark: SparkSession) -> dict[str, str]:
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Pinned so repeated scans of a file produce the same splits even if the executor count changes.
    conf = _DEFAULT_CONF | {"spark.sql.files.minPartitionNum": parallelism}
    if is_local(spark):
        # Spark's defaults are tuned for clusters and leave most local cores idle on small inputs.
        conf |= {
            "spark.sql.shuffle.partitions": parallelism,
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        }
    return conf
