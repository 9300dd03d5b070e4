"""Read CSV files with no declared schema, using the exports' record, quoting and null rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import DataType

from starmart.functions import csv_text
from starmart.functions.sql_text import string_literal
from starmart.operators.columns import with_columns_evaluated_once
from starmart.operators.ordering import add_dense_id
from starmart.schemas import POSITION
from starmart.sources.csv_blocks import BLOCK_BYTES
from starmart.sources.csv_folder import CsvFolder
from starmart.sources.csv_records import one_row_per_record, with_records

# Value types are bit flags, so the types in a column can be aggregated with bitwise OR.
_INTEGER = 1
_HUGE_INTEGER = 2
_FRACTION = 4
_TRUTH = 8
_OTHER = 16
_DIGITS = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def infer_types(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Infer column types for every CSV file at or under ``path``, returning one row per column.

    Inference uses all values. ``inferred_type`` is bigint for 64-bit integers, double for numbers
    where at least one has a decimal point or exponent, boolean for case-insensitive true and false,
    null if there are no values, and string otherwise. Numeric columns include their min and max.
    Records with too many fields or malformed quoting are excluded.
    """
    cells = _classify_cells(_records(spark, path, block_bytes))
    int_value = when(col("kind") == _INTEGER, col("value").try_cast("bigint"))
    float_value = when(col("kind") <= _FRACTION, col("value").try_cast("double"))
    column_stats = cells.groupBy("file_id", "column_no", "column_name").agg(
        _infer_type(bit_or("kind")).alias("inferred_type"),
        count_if(col("record_no") > 0).alias("row_count"),
        count("value").alias("values"),
        F.min(int_value).alias("int_min"),
        F.max(int_value).alias("int_max"),
        F.min(float_value).alias("float_min"),
        F.max(float_value).alias("float_max"),
    )
    return column_stats.selectExpr(
        "file_id AS path",
        "column_no",
        "column_name",
        "inferred_type",
        "row_count",
        "row_count - values AS null_count",
        *(
            f"if(inferred_type = 'bigint', {n}, null) {n}"
            for n in ("int_min", "int_max")
        ),
        *(
            f"if(inferred_type = 'double', {n}, null) {n}"
            for n in ("float_min", "float_max")
        ),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, DataType] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, adding ``row_pos`` in read order.

    Columns are resolved by name and are null for files that lack them. A value that does not match
    its declared type fails the job. If ``columns`` is omitted, names and types are inferred as in
    ``infer_types``. The same malformed records are dropped; ``read_csv_folder`` quarantines them.
    """
    records = _records(spark, path, block_bytes)
    dtypes = columns or _infer_column_types(records)

    def cast_column(index: int, name: str) -> Column:
        raw_col, dtype = f"value_{index}", dtypes[name]
        if dtype not in csv_text.FORMATS:
            return col(raw_col).cast(dtype).alias(name)
        error = raise_error(concat(lit(f"malformed {name}: "), raw_col))
        is_malformed = expr(csv_text.misfits(raw_col, dtype))
        return when(is_malformed, error).otherwise(col(raw_col).cast(dtype)).alias(name)

    fields = (
        f"get(fields, int(array_position(header, {string_literal(n)})) - 1)"
        for n in dtypes
    )
    values = (
        f"{csv_text.unless_null_marker(field)} value_{i}"
        for i, field in enumerate(fields)
    )
    raw_df = records.filter("record_no > 0").selectExpr("file_no", "record_no", *values)
    numbered_df = add_dense_id(raw_df, POSITION, ["file_no", "record_no"])
    return numbered_df.select(
        POSITION, *(cast_column(*column) for column in enumerate(dtypes))
    )


def _records(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Read the header and well-formed records of each file, parsed into ``fields``."""
    records = one_row_per_record(
        with_records(CsvFolder(spark, path, block_bytes).stretches())
    )
    parsed = with_columns_evaluated_once(
        records, {"fields": csv_text.fields_of(col("record"))}
    )
    is_valid = (size("fields") <= size("header")) & ~csv_text.has_broken_quoting(
        col("record")
    )
    return parsed.filter((col("record_no") == 0) | is_valid)


def _classify_cells(records: DataFrame) -> DataFrame:
    """Explode records into cells with a ``value`` and a ``kind`` flag. Header values are null."""
    cells = records.select("*", posexplode("header").alias("place", "column_name"))
    field_value = expr(csv_text.unless_null_marker("get(fields, place)"))
    value = col("value")
    type_flag = (
        when(isnull(value), 0)
        .when(lower(value).isin("true", "false"), _TRUTH)
        .when(~value.rlike(_DECIMAL), _OTHER)
        .when(~value.rlike(_DIGITS), _FRACTION)
        .when(isnull(value.try_cast("bigint")), _HUGE_INTEGER)
        .otherwise(_INTEGER)
    )
    values_df = cells.withColumn("value", when(col("record_no") > 0, field_value))
    return values_df.withColumns({"column_no": col("place") + 1, "kind": type_flag})


def _infer_type(type_flags: Column) -> Column:
    return (
        when(type_flags == _INTEGER, "bigint")
        .when(
            type_flags.between(_FRACTION, _FRACTION | _HUGE_INTEGER | _INTEGER),
            "double",
        )
        .when(type_flags == _TRUTH, "boolean")
        .when(type_flags > 0, "string")
    )


def _infer_column_types(records: DataFrame) -> dict[str, DataType]:
    types_df = (
        _classify_cells(records)
        .groupBy("column_name")
        .agg(
            F.min("column_no").alias("column_no"),
            _infer_type(bit_or("kind")).alias("kind"),
        )
    )
    sorted_rows = sorted(
        types_df.collect(), key=lambda row: (row.column_no, row.column_name)
    )
    return {
        row.column_name: DataType.fromDDL(row.kind or "string") for row in sorted_rows
    }
