"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, lets each reader prune columns, and tells the planner
its real size, so that broadcasts are decided on measured bytes.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.files import FileSystemClient, TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        root = _get_scratch_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = FileSystemClient(
                spark, root
            ).temporary_folder(root, "cohortlake")
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing ``scratch_scope`` exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running applications."""
    parent = _get_application_folder(spark).path
    folder = FileSystemClient(spark, parent).temporary_folder(parent, "scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_reload(df, scratch_path(df.sparkSession, prefix))


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    should_stop: Callable[[DataFrame], bool],
    prefix: str,
) -> DataFrame:
    """Apply ``step`` until ``should_stop`` is true, materializing each iteration and then deleting the previous one."""
    parent = scratch_path(df.sparkSession, prefix)
    previous_folder = None
    while True:
        folder = FileSystemClient(df.sparkSession, parent).temporary_folder(
            parent, "step"
        )
        df = _write_and_reload(df, f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        if should_stop(df):
            return df
        df, previous_folder = step(df), folder
