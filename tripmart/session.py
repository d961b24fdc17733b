"""Spark session configuration and helpers for running concurrent jobs in one session."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Compressed trip data expands about 20x in a sort or a hash table.
TASK_INPUT_BYTES = 16 << 20
GROUPS_PER_TASK = 500_000
_SETTINGS_LOCK = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], list[str]] = {}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat their plans; let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tripmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return use_utc_timezone(builder.getOrCreate())


def use_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC so that DST does not shift the meters' wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def using_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a setting. Streaming queries started in the block keep the override.

    Overrides may overlap across threads; the last one to exit restores the original value.
    """
    with _SETTINGS_LOCK:
        saved_values = _active_overrides.setdefault((spark, key), [])
        saved_values.append(saved_values[0] if saved_values else spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            original_value = saved_values.pop()
            if not saved_values:
                del _active_overrides[spark, key]
                spark.conf.set(key, original_value)


def _cap_size_setting(
    spark: SparkSession, key: str, limit: int
) -> AbstractContextManager[None]:
    """Temporarily cap a size setting, such as ``128m``, at ``limit`` bytes."""
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return using_setting(
        spark, key, min(limit, int(size) << 10 * "bkmgtp".index(unit or "b"))
    )


def bounded_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input partition size so that each task can sort or group in memory."""
    return _cap_size_setting(
        spark, "spark.sql.files.maxPartitionBytes", TASK_INPUT_BYTES
    )


@contextmanager
def bounded_grouping(spark: SparkSession, groups: int) -> Iterator[None]:
    """Temporarily scale partition counts to bound task memory for up to ``groups`` narrow groups.

    Spark sizes tasks by compressed bytes, and key counts compress very well. By default, AQE
    coalesces shuffle partitions until a single hash table holds ten million keys.
    """
    num_partitions = max(get_shuffle_partitions(spark), -(-groups // GROUPS_PER_TASK))
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with (
        bounded_scans(spark),
        _cap_size_setting(spark, advisory_size_key, TASK_INPUT_BYTES // 4),
        using_setting(spark, SHUFFLE_PARTITIONS, num_partitions),
    ):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to make use of otherwise idle cores.

    Returns their results in order. If any fails, the others finish and the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
