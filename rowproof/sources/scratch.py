"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowproof.sources.filesystem import FileSystem

_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder that lasts until the program ends.
    On a cluster such a folder would be invisible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_SETTING} to a folder that all executors can read and write."
            )
        temp_dir = tempfile.mkdtemp(prefix="rowproof-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        root = Path(temp_dir).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root, without creating it."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory at a ``new_scratch_path`` that is deleted recursively when the application exits."""
    path = new_scratch_path(spark, purpose)
    filesystem = FileSystem(spark, path)
    filesystem.make_folder(path)
    filesystem.delete_at_exit(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch storage and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that wide or large data is compressed and later scans can prune it.

    The staged files are deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    FileSystem(df.sparkSession, path).delete_at_exit(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger Spark's ContextCleaner to remove the shuffle files and broadcasts of materialized steps.

    Cleanup relies on driver garbage collection, which by default Spark forces only every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
