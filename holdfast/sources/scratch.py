"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives
the optimizer accurate size statistics, so Spark broadcasts it only when it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# No _SUCCESS marker is needed, since a directory is only referenced after its write completes.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or application exits."""
    return f"{_scope.get() or application_folder(spark)}/{uuid.uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted on exit."""
    with _lock:
        checkpoint_dir = shared_folder(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _application_folders:
            folder = f"{checkpoint_dir}/holdfast-{uuid.uuid4().hex}"
            Files(spark, folder).create_temporary(folder)
            _application_folders[key] = folder
        return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit. Required for long-running jobs."""
    folder = scratch_path(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        Files(spark, folder).remove_own(folder)


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, optionally in a different session."""
    spark = spark or frame.sparkSession
    folder = folder or scratch_path(spark)
    frame.write.options(**NO_SUCCESS_FILE).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
