"""Incrementally update the sales fact and rejects tables as files for all six exports arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from starmart.loads.sales import RevisableSalesFact
from starmart.operators.columns import union_by_name
from starmart.operators.joins import semi_join, skew_join
from starmart.schemas import EXPORT_COLUMNS, FATO_SALES, LONG, POSITION, TEXT
from starmart.session import run_concurrently
from starmart.sources.csv_records import (
    SOURCES,
    good_records,
    judge_records,
    quarantined_records,
    split_files,
)
from starmart.sources.exports import ORDER_SOURCES, Exports
from starmart.storage.batches import BatchTable
from starmart.storage.scratch import releasing_staged_tables
from starmart.streaming.job import StreamJob, held

_POSITION_COLUMNS = {"file_id": LONG, "record_no": LONG}
# File ids are arbitrary longs and can arrive in any order, so a position could overflow a long.
_POSITION_EXPR = f"CAST(file_id AS DECIMAL(19, 0)) * {2**31} + record_no"


class SalesFromFiles(StreamJob):
    """Ingests valid records from incoming files and rebuilds the affected orders.

    The stream has one row per file, with ``file_id``, ``source_name`` and ``body``. After each
    micro-batch, the fact and rejects tables match a full rebuild except for their surrogate keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = {
            source: BatchTable(
                spark, f"{folder}/{source}", _POSITION_COLUMNS | EXPORT_COLUMNS[source]
            )
            for source in SOURCES
        }
        quarantine_columns = _POSITION_COLUMNS | {
            "source_name": TEXT,
            "reason": TEXT,
            "record": TEXT,
        }
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_columns)
        self.sales = RevisableSalesFact(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(judge_records(split_files(batch_df))) as validated_df:
            writes = [
                partial(table.append, good_records(validated_df, source), batch_id)
                for source, table in self._records.items()
            ]
            writes.append(
                partial(
                    self.quarantine.append, quarantined_records(validated_df), batch_id
                )
            )
            run_concurrently(self.spark, *writes)
        all_exports = self._exports(range(batch_id + 1))
        with releasing_staged_tables():
            affected_orders = _find_affected_orders(
                self._exports([batch_id]), all_exports
            )
            self.sales.replace_orders(
                all_exports, affected_orders, revision=batch_id + 1
            )

    def result(self) -> DataFrame:
        """Return the union of the fact and rejects tables, without surrogate keys."""
        fact, rejects = (
            df.withColumn("table_name", lit(name))
            for name, df in self.sales.tables().items()
        )
        combined_df = fact.unionByName(rejects, allowMissingColumns=True)
        return combined_df.select(
            "table_name", *FATO_SALES.data_columns, "product_category_name"
        )

    def _exports(self, batch_ids: range | list[int]) -> Exports:
        def read_source(source: str) -> DataFrame:
            records = self._records[source].read(batch_ids)
            return records.selectExpr(
                f"{_POSITION_EXPR} AS {POSITION}", *EXPORT_COLUMNS[source]
            )

        return Exports(read_source)


def _find_affected_orders(new_exports: Exports, all_exports: Exports) -> DataFrame:
    """Return the ids of orders affected by new records, directly or via a customer or product."""
    affected = [new_exports[source] for source in ORDER_SOURCES]
    affected.append(
        semi_join(
            all_exports.orders, new_exports.customers, "customer_id", match_nulls=True
        )
    )
    affected.append(
        semi_join(
            all_exports.order_items,
            new_exports.products,
            "product_id",
            match_nulls=True,
        )
    )
    if not new_exports.products.filter(isnull("product_id")).isEmpty():
        # An order without items has a null product_id, which matches a product with a null id.
        orders_with_items = all_exports.order_items.select("order_id").distinct()
        affected.append(
            skew_join(
                all_exports.orders, orders_with_items, "order_id", "left_anti", True
            )
        )
    return union_by_name(df.select("order_id") for df in affected)
