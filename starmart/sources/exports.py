"""Readers for the six typed source exports that all downstream tables are built from."""

from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.packing import NATURAL_IDS, pack_ids
from starmart.schemas import CSV_FILE_COLUMNS, EXPORT_COLUMNS, export_schema, struct_of

# The exports whose rows each belong to one order.
ORDER_SOURCES = ("orders", "order_items", "payments", "reviews")


def table_name(source: str) -> str:
    """Return the table name of an export in a data folder."""
    return f"shop_{source}"


def file_name(source: str) -> str:
    """Return the name of an export's Parquet file or folder of Parquet files."""
    return f"{table_name(source)}.parquet"


def table_path(data_dir: str, source: str) -> str:
    """Return the path of an export in a data folder."""
    return f"{data_dir}/{file_name(source)}"


class Exports:
    """The six exports, each with a ``row_pos`` column and loaded lazily on first access."""

    def __init__(self, load_export: Callable[[str], DataFrame]):
        self._open = cache(load_export)

    def __getitem__(self, source: str) -> DataFrame:
        return self._open(source)

    def replace(self, **overrides: DataFrame) -> "Exports":
        """Return a copy with the named exports replaced."""
        unknown = sorted(set(overrides) - set(EXPORT_COLUMNS))
        if unknown:
            raise KeyError(f"no such exports: {', '.join(unknown)}")
        return Exports(
            lambda source: overrides[source] if source in overrides else self[source]
        )

    def packed(self, columns: Collection[str] = NATURAL_IDS) -> "Exports":
        """Return a copy with packed ids. Use ``unpack_ids`` to restore them in any result."""
        return Exports(lambda source: pack_ids(self[source], columns))

    @property
    def customers(self) -> DataFrame:
        """One customer record per order; ``customer_unique_id`` is the person behind it."""
        return self["customers"]

    @property
    def orders(self) -> DataFrame:
        """Order records. An order is re-exported whenever its status changes."""
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        """One row per unit sold."""
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        """The payments of each order."""
        return self["payments"]

    @property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self["products"]

    @property
    def reviews(self) -> DataFrame:
        """One row per review and order."""
        return self["reviews"]


def read_export(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one export from a data folder using its declared schema."""
    return spark.read.schema(export_schema(source)).parquet(
        table_path(data_dir, source)
    )


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Return the typed exports in a data folder."""
    return Exports(partial(read_export, spark, data_dir))


def read_csv_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw CSV files in a data folder, one unparsed file per row."""
    schema = struct_of(CSV_FILE_COLUMNS)
    return spark.read.schema(schema).parquet(table_path(data_dir, "csv_files"))
