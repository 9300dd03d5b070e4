"""Incremental appends and revisions to the sales fact, without a full rebuild or id reassignment."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
)

from starmart.functions.dates import start_of_day
from starmart.operators.columns import union_with_label
from starmart.operators.groups import dedupe_first
from starmart.operators.joins import skew_join
from starmart.operators.packing import pack_ids, unpack_ids
from starmart.plans.facts import build_sale_candidates
from starmart.schemas import FATO_SALES, INTEGER, SALES_NULL, TEXT, Table
from starmart.session import run_concurrently
from starmart.sources.exports import ORDER_SOURCES, Exports
from starmart.storage.batches import BATCH_COLUMN, BatchTable
from starmart.storage.scratch import stage


def _offset_surrogate_ids(df: DataFrame, store: BatchTable, table: Table) -> DataFrame:
    """Offset 1-based surrogate ids so they start after the maximum id ever stored."""
    if not store.batches():
        return df
    max_id = store.read().agg(F.max(table.surrogate_id)).first()[0] or 0
    return df.withColumn(table.surrogate_id, col(table.surrogate_id) + max_id)


def split_orders_at(
    orders: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Keep each order's first row and split into pre-cutoff purchases and the rest (undated too)."""
    deduped_orders = unpack_ids(dedupe_first(pack_ids(orders), ["order_id"]))
    is_before_cutoff = coalesce(
        col("order_purchase_timestamp") < start_of_day(cutoff_date), lit(False)
    )
    return deduped_orders.filter(is_before_cutoff), deduped_orders.filter(
        ~is_before_cutoff
    )


class IncrementalSalesFact:
    """A stored sales fact to which each period's orders are appended as a numbered load."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, FATO_SALES.built_types)

    def append(self, exports: Exports, load_no: int) -> None:
        """Append the sales of ``exports.orders``, continuing the id sequence. Skip existing loads."""
        if not self._table.has(load_no):
            sales = build_sale_candidates(exports).fact()
            self._table.append(
                _offset_surrogate_ids(sales, self._table, FATO_SALES), load_no
            )

    def read(self) -> DataFrame:
        """Return the fact table, with the ``load_no`` that inserted each row."""
        load_no = col(BATCH_COLUMN).cast(INTEGER).alias("load_no")
        return self._table.read_batches().select(
            "sales_id", load_no, *FATO_SALES.data_columns
        )


def split_late_reviews(
    reviews: DataFrame, hours: int = 168
) -> tuple[DataFrame, DataFrame]:
    """Return (other, late) reviews. Late ones have an order id and took over ``hours`` to answer."""
    deadline = col("review_creation_date") + make_dt_interval(hours=lit(hours))
    is_past_deadline = isnotnull("order_id") & (
        col("review_answer_timestamp") > deadline
    )
    is_late = coalesce(is_past_deadline, lit(False))
    return reviews.filter(~is_late), reviews.filter(is_late)


class RevisableSalesFact:
    """A stored sales fact and its reject table that support replacing individual orders' rows.

    A revision appends the new rows to both tables, then writes the list of replaced orders.
    That list acts as the commit marker, so the two tables are updated atomically.
    """

    _BASE = 0

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._stores = [
            (table, BatchTable(spark, f"{path}/{table.name}", table.built_types))
            for table in (FATO_SALES, SALES_NULL)
        ]
        self._replaced = BatchTable(
            spark, f"{path}/replaced_orders", {"order_id": TEXT}
        )

    def create(self, exports: Exports) -> None:
        """Write the initial full load, unless it already exists."""
        self._write(build_sale_candidates(exports).tables(), self._BASE)

    def replace_orders(
        self, exports: Exports, orders: DataFrame, revision: int | None = None
    ) -> None:
        """Rebuild, from the current exports, the orders whose ``order_id`` occurs in ``orders``.

        Rebuilt rows get new ids. The rows and ids of all other orders are unchanged. Passing an
        explicit ``revision`` (numbered from 1) makes it safe to retry with the same input.
        """
        order_ids = stage(orders.select("order_id").distinct(), "revised-orders")
        packed_exports = exports.packed()
        packed_order_ids = pack_ids(order_ids)

        def filter_affected_rows(source: str) -> DataFrame:
            df = skew_join(
                packed_exports[source],
                packed_order_ids,
                "order_id",
                "left_semi",
                match_nulls=True,
            )
            return unpack_ids(stage(df, f"revised-{source}"))

        affected_dfs = run_concurrently(
            self._spark,
            *(partial(filter_affected_rows, source) for source in ORDER_SOURCES),
        )
        revised_exports = exports.replace(**dict(zip(ORDER_SOURCES, affected_dfs)))
        # Skip past uncommitted revisions too, so their orphaned rows are not included in this one.
        revision = revision or max(store.next_batch() for _, store in self._stores)
        self._write(build_sale_candidates(revised_exports).tables(), revision)
        self._replaced.append(order_ids, revision)

    def tables(self) -> dict[str, DataFrame]:
        """Return a snapshot of both tables' current rows, unaffected by later revisions."""
        revisions = list(self._replaced.batches())
        replaced_orders = self._replaced.read_batches(revisions)
        latest_revisions = replaced_orders.groupBy("order_id").agg(
            F.max(BATCH_COLUMN).alias("revision")
        )

        def read_current_rows(store: BatchTable) -> DataFrame:
            df = store.read_batches([self._BASE, *revisions])
            df = skew_join(df, latest_revisions, "order_id", "left", match_nulls=True)
            is_current = col(BATCH_COLUMN) == coalesce("revision", lit(self._BASE))
            return df.filter(is_current).select(*store.columns)

        return {table.name: read_current_rows(store) for table, store in self._stores}

    def _write(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        def write_table(table: Table, store: BatchTable) -> None:
            store.append(
                _offset_surrogate_ids(tables[table.name], store, table), batch_id
            )

        run_concurrently(
            self._spark, *(partial(write_table, *pair) for pair in self._stores)
        )


def count_rows_per_order(orders: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows for each ``order_id`` in ``orders``, with one column named after each table."""
    keys = {
        name: df.select("order_id") for name, df in {**tables, "wanted": orders}.items()
    }
    counts = (
        pack_ids(union_with_label(keys, "table"))
        .groupBy("order_id")
        .agg(*(count_if(col("table") == name).alias(name) for name in keys))
    )
    return unpack_ids(counts.filter(col("wanted") > 0).drop("wanted"))
