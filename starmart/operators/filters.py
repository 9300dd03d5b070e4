"""Row filters and splits, built on simple predicates that Spark pushes down to the scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from starmart.functions.nulls import any_null


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(any_null(columns or df.columns))


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(~any_null(columns or df.columns))


def quarantine_split(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows without nulls in ``columns`` and all remaining rows."""
    return drop_nulls(df, columns), rows_with_nulls(df, columns)


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``column`` is not null and rows where it is null."""
    return quarantine_split(df, [column])


def filter_by_value(df: DataFrame, column: str, value) -> DataFrame:
    """Return rows where ``column`` equals ``value`` exactly. ``None`` matches no rows."""
    return df.filter(col(column) == lit(value))


def split_by_value(df: DataFrame, column: str, values: Sequence) -> dict:
    """Map each of ``values`` to a DataFrame of its matching rows, which may be empty."""
    return {value: filter_by_value(df, column, value) for value in values}


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Unlike SQL's ``NOT IN``, this keeps nulls."""
    return df.filter(isnull(column) | ~col(column).isin(*values))
