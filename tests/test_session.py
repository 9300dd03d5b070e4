"""Test isolation between concurrent jobs in one Spark session."""

from functools import partial
from threading import Barrier

from starmart.session import run_concurrently


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_job(name: str) -> tuple[str, str]:
        inherited = context.getLocalProperty("owner")
        barrier.wait()
        context.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, context.getLocalProperty("owner")

    context.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, partial(run_job, "first"), partial(run_job, "second")
        )
        assert results == [("caller", "first"), ("caller", "second")]
        assert context.getLocalProperty("owner") == "caller"
    finally:
        context.setLocalProperty("owner", None)
