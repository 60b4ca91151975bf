"""SparkSession builder and the recommended Spark configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect query results.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A ten-report job generates more classes than the default codegen cache (100 entries) holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # An executor and its Python worker each hold a few off-heap copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6000000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every student, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_config(cores: int) -> dict[str, str]:
    """Return a local-mode configuration tuned to use every core even on small inputs."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        # By default, each sort and aggregation in each task allocates 32 MB or more up front.
        "spark.buffer.pageSize": "2m",
        # A single session needs no isolation, and without it generated code is compiled only once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("markledger")
    return builder.config(map={**SESSION_CONFIG, **(config or {})}).getOrCreate()
