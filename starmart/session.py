"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on skewed keys rely on these two settings, which are Spark's defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load exceeds the default codegen cache of 100 classes and builds thousands of expressions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master and sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("starmart")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def unless_configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        # Spark stores a running query's id in thread-local properties, so each job needs its own
        # copy of them. Each call to inheritable_thread_target makes one.
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
