"""Spark session setup and query plan tuning settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark 4.1 may assume that a union keeps the partitioning of its inputs, skip the next shuffle, and then
# lose that partitioning in adaptive execution.
REQUIRED_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs have the same initial stages; these two settings let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold, read from the session config, that affects a job's plan but never its results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Row count at which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = PlanThreshold("spark.starmart.hotKeyRows", 5_000)
# Target number of sales rows per task when shuffling by invoice.
TASK_ROWS = PlanThreshold("spark.starmart.taskRows", 500_000)
# Maximum row count for which the library requests a broadcast.
BROADCAST_ROWS = PlanThreshold("spark.starmart.broadcastRows", 2_000_000)
# Invoice numbers per stored table partition. A late-arriving invoice rewrites at most one such partition.
BLOCK_INVOICES = PlanThreshold("spark.starmart.blockInvoices", 100_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS``, the only persistent change that the library makes to a session.

    Jobs and streams call this on startup. Call it explicitly before using operators on your own tables.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
