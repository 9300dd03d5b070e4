"""Operators for adding, transforming and dropping columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from starmart.functions.keys import key_digest, key_parts
from starmart.functions.sql_text import identifier, string_literal
from starmart.schemas import struct_of

# Length of the source data's natural keys, in hex digits.
ID_LENGTH = 32


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the columns is missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise KeyError(f"no such columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``KeyError`` if one is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike ``withColumnsRenamed``, raise ``KeyError`` if one is missing."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def fill_null(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls in ``column`` with ``value``."""
    return df.withColumn(column, coalesce(column, lit(value)))


def sum_columns(df: DataFrame, left: str, right: str, output_col: str) -> DataFrame:
    """Add ``output_col`` as the sum of two columns. The result is null if either input is null."""
    return df.withColumn(output_col, col(left) + col(right))


def truncate_string(df: DataFrame, column: str, length: int) -> DataFrame:
    """Truncate a string column to its first ``length`` characters."""
    return df.withColumn(column, substring(column, 1, length))


def with_hex_id(df: DataFrame, output_col: str, keys: Sequence[str]) -> DataFrame:
    """Add a surrogate key in the natural keys' hex format. ``keys`` must uniquely identify a row.

    The id is a deterministic hash, so a retried task assigns each row the same id.
    """
    return truncate_string(
        df.withColumn(output_col, key_digest(key_parts(keys))), output_col, ID_LENGTH
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row.

    With ``withColumns``, predicate pushdown would inline their expressions into every downstream
    filter on them. Spark cannot push those filters through a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's key in ``frames`` as ``label_col``."""
    return union_by_name(
        df.selectExpr(f"{string_literal(name)} AS {identifier(label_col)}", "*")
        for name, df in frames.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: dict[str, DataType]
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = struct_of(columns)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
