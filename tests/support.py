"""Helpers for building small test tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.definitions import get_sql_definition
from starmart.schemas import CSV_FILE_COLUMNS, EXPORT_COLUMNS, export_schema, struct_of
from starmart.sources.exports import Exports, table_name, table_path

EXPORT_SCHEMAS = {source: export_schema(source) for source in EXPORT_COLUMNS}
EXPORT_SCHEMAS["csv_files"] = struct_of(CSV_FILE_COLUMNS)


def make_arrow_table(source: str, rows: list[dict]) -> pa.Table:
    """Build a source's Arrow table. Missing columns are null; ``row_pos`` defaults to list order."""
    indexed_rows = [
        {"row_pos": row_pos, **row} for row_pos, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(indexed_rows, to_arrow_schema(EXPORT_SCHEMAS[source]))


def make_export_df(spark, source: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows), EXPORT_SCHEMAS[source])


def make_exports(spark, shop: dict[str, list[dict]]) -> Exports:
    return Exports(lambda source: make_export_df(spark, source, shop.get(source, [])))


def table(spark, schema: str, *rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def write_shop(folder: Path, shop: dict[str, list[dict]]) -> str:
    for source in EXPORT_SCHEMAS:
        pq.write_table(
            make_arrow_table(source, shop.get(source, [])),
            table_path(str(folder), source),
        )
    return str(folder)


def read_shop(data_dir: str, source: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, source)).to_pylist()


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for source in EXPORT_SCHEMAS:
            conn.read_parquet(table_path(data_dir, source)).create_view(
                table_name(source)
            )
        return pa.table(conn.sql(statement))


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples sorted by non-float values."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = [row.values() for row in result.to_pylist()]
    return sorted(
        map(tuple, result),
        key=lambda r: [str(v) for v in r if not isinstance(v, float)],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, comparing floats to a 1e-9 relative tolerance and the rest exactly."""
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]
    assert rows(actual) == expected_approx


def _type_family(field: pa.Field) -> str:
    """Return a column's type ignoring width and precision, which differ between Spark and DuckDB."""
    if pa.types.is_decimal(field.type):
        return f"{field.type.scale} decimals"
    return (
        "0 decimals"
        if pa.types.is_integer(field.type)
        else str(field.type).partition("<")[0]
    )


def assert_matches_reference(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    expected = sql(data_dir, get_sql_definition(query_name))
    assert actual_df.columns == expected.column_names
    assert list(map(_type_family, to_arrow_schema(actual_df.schema))) == list(
        map(_type_family, expected.schema)
    )
    assert_same_rows(actual_df, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
