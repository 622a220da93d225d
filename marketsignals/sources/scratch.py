"""Materialize intermediate tables to shared storage so that results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketsignals.session import is_local
from marketsignals.sources.folders import TemporaryFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, root, "marketsignals"
        ).path
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh location under ``spark.checkpoint.dir``. It lasts until the application or ``scratch_scope`` ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block, so they do not accumulate in long runs."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, lets each reader prune columns, and gives Spark accurate size statistics for
    join planning. Unlike caching, it uses no executor memory and needs no ``unpersist``.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
