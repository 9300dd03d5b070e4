"""Relational constraint checks, implemented as Spark jobs that return the violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DecimalType, VarcharType

from starmart.functions.nulls import any_null
from starmart.operators.filters import drop_nulls
from starmart.schemas import COPIES, Table


def _row_count() -> Column:
    return count("*").alias("row_count")


def check_primary_key(
    df: DataFrame, keys: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the null or duplicate keys across ``df`` and ``existing_df``, with row counts."""
    keys_df = df.select(*keys)
    if existing_df is not None:
        keys_df = keys_df.unionByName(existing_df.select(*keys))
    return (
        keys_df.groupBy(*keys)
        .agg(_row_count())
        .filter((col("row_count") > 1) | any_null(keys))
    )


def check_foreign_key(
    child: DataFrame,
    keys: Sequence[str],
    parent: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null keys missing from ``parent``, with row counts per key and ``group_by``."""
    key_counts = drop_nulls(child, keys).groupBy(*group_by, *keys).agg(_row_count())
    return key_counts.join(
        parent.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*key_counts.columns)


def build_limit_violation_conditions(table: Table) -> dict[str, str]:
    """Map each varchar or decimal column to a SQL condition matching values over its limit."""
    conditions = {}
    for name, dtype in table.columns.items():
        if isinstance(dtype, VarcharType):
            # Byte length is cheap, so check it first and count characters only for long values.
            length_checks = (
                f"{unit}_length(string({name})) > {dtype.length}"
                for unit in ("octet", "char")
            )
            conditions[name] = " AND ".join(length_checks)
        elif isinstance(dtype, DecimalType):
            conditions[name] = f"abs({name}) >= {10 ** (dtype.precision - dtype.scale)}"
    return conditions


def check_limits(df: DataFrame, table: Table) -> DataFrame:
    """Return values that exceed their declared length or precision, as strings, with row counts.

    Declared columns missing from ``df`` are skipped. Rows are weighted by ``copies``, if present.
    """
    conditions = {
        name: cond
        for name, cond in build_limit_violation_conditions(table).items()
        if name in df.columns
    }
    copies = COPIES if COPIES in df.columns else f"1L AS {COPIES}"
    bad_values = (
        f"if({cond}, string({name}), null) AS {name}"
        for name, cond in conditions.items()
    )
    return (
        df.filter(" OR ".join(conditions.values()))
        .selectExpr(copies, *bad_values)
        .unpivot(COPIES, list(conditions), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.sum(COPIES).alias("row_count"))
    )


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their stored types.

    A value that does not fit fails the job instead of being truncated or set to null. Call this
    last before a write: Spark may push a later filter, including this check, ahead of earlier ones.
    """
    conditions = build_limit_violation_conditions(table)

    def build_cast_expr(name: str) -> str:
        expr = f"CAST({name} AS {table.stored_types[name].simpleString()})"
        if name in conditions:
            error = (
                f"raise_error('{table.name}.{name}: a value exceeds the declared type')"
            )
            expr = f"if({conditions[name]}, {error}, {expr})"
        return f"{expr} AS {name}"

    return df.selectExpr(*map(build_cast_expr, table.columns))
