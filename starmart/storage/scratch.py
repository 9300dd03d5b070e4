"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, and gives the planner accurate
size statistics.
"""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.session import unless_configured
from starmart.storage import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Only paths generated by ``stage`` are tracked here, and only these are ever deleted.
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged_in_block: ContextVar[list[DataFrame]] = ContextVar("staged_in_block")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(files.make_temporary_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, persistent output path in the shared folder for a job with no target."""
    return f"{get_shared_folder(spark)}/starmart-output/{label}-{uuid4().hex}"


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder, deleted on application exit."""
    return (
        f"{_get_scratch_folder(spark, get_shared_folder(spark))}/{label}-{uuid4().hex}"
    )


def stage(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize ``df`` as a table that lasts until dropped or the application exits."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    _staged_in_block.get([]).append(staged_df)
    return staged_df


def drop_staged_table(staged_df: DataFrame) -> None:
    """Delete a table returned by ``stage``. Derived DataFrames can no longer be computed."""
    fs, hadoop_path = files.resolve_hadoop_path(
        staged_df.sparkSession, _staged_paths.pop(staged_df)
    )
    fs.delete(hadoop_path, True)


@contextmanager
def releasing_staged_tables() -> Iterator[None]:
    """Drop all tables staged in this context on exit, so long-running jobs do not leak them."""
    staged_dfs = []
    token = _staged_in_block.set(staged_dfs)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for staged_df in staged_dfs:
            if staged_df in _staged_paths:
                drop_staged_table(staged_df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files when each query ends rather than on garbage collection.

    No shuffle is reused across staged tables, so a long job then needs only enough disk space for
    its largest step. An explicit session setting takes precedence.
    """
    return unless_configured(spark, {_SHUFFLE_CLEANUP: "true"})
