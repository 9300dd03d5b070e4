"""Hadoop file system utilities for operations that the DataFrame API lacks."""

import re
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently

# Codec for persistent tables. It halves hex ids, which Parquet's default codec cannot compress.
STORED_CODEC = "zstd"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it. Both can be serialized for tasks."""
    uri = (
        resolve_hadoop_path(spark, qualify_path(spark, path))[1].toUri().toASCIIString()
    )
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_outputs(outputs: Mapping[str, DataFrame], folder: str) -> None:
    """Write the DataFrames concurrently, each as a new Parquet table at ``folder/<name>``."""
    spark = next(iter(outputs.values())).sparkSession
    writes = (
        partial(df.write.parquet, f"{folder}/{name}") for name, df in outputs.items()
    )
    run_concurrently(spark, *writes)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they are missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subfolder of ``parent``. Only the subfolder is deleted on application exit."""
    path = f"{parent}/starmart-scratch-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
