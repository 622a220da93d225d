"""SparkSession setup for the CLI. The library itself runs in any classic session and does not modify its config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single study or micro-batch overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

# Streaming state never expires, so on a cluster use RocksDB to keep it on disk rather than on the heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``config`` overrides all defaults in this module. ``spark-submit`` options override all but ``_STARTUP_CONFIG``.
    """
    builder = SparkSession.builder.appName("marketsignals").config(
        map=_STARTUP_CONFIG | dict(config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        _SQL_DEFAULTS | (local_defaults if is_local(spark) else _CLUSTER_DEFAULTS)
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
