"""Scratch space on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.filesystem import HadoopTempDirectory

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[HadoopTempDirectory]] = ContextVar("short_lived")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. By default, its contents are kept until the application exits."""
    temp_dir = HadoopTempDirectory(spark, f"{get_scratch_root(spark)}/starmart")
    _scoped_temp_folders.get([]).append(temp_dir)
    return f"{temp_dir.location}/{purpose}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage, lets several plans reuse one computation, and gives Spark accurate size
    statistics, so that it broadcasts the result only if it is small.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete data this thread materializes in the ``with`` block on exit. Intended for long-running applications."""
    temp_dirs: list[HadoopTempDirectory] = []
    token = _scoped_temp_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
