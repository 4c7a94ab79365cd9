"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import is_local, is_broadcastable
from txnrisk.sources.files import ManagedFolder

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_current_scope: ContextVar[str] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="txnrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = ManagedFolder(spark, get_shared_folder(spark))
            folder.remove_at_exit()
            _application_folders[app_id] = folder.path
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_current_scope.get(None) or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged inside the block. Streams need this for each micro-batch."""
    folder = ManagedFolder(spark, get_application_folder(spark))
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Like ``checkpoint``, this truncates the lineage. It also enables column pruning in later scans and
    provides accurate size statistics for broadcast decisions.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame unless it is small enough that recomputing it is cheaper than writing it."""
    return df if is_broadcastable(df) else stage(df)
