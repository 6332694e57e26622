"""SparkSession setup, with helpers for scoped configuration and concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No job adds jars to its session, and a class loader per session slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A job runs dozens of small plans, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# (session, setting) -> number of active contexts that rely on the applied default.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with library defaults. ``spark-submit`` sets master and resources."""
    config = DEFAULT_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("tendermill").config(map=config).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not set.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        applied_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update((spark, key) for key in applied_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
