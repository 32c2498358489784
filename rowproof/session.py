"""SparkSession builder with the default configuration for rowproof jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Rule conditions use ANSI SQL, so an invalid cast must raise an error instead of silently returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Capturing the Python call site of every column expression makes large query plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB to keep streaming deduplication state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The rest of the library works with any session and never modifies its config."""
    builder = SparkSession.builder.appName("rowproof").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
