"""Upserts that track each order's latest state as orders are re-exported with a new status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from starmart.plans.extracts import get_latest_order_rows
from starmart.schemas import EXPORT_COLUMNS, LONG, POSITION, TEXT
from starmart.storage.batches import KeyedTable

_ORDER_STATE_COLUMNS = {
    "order_id": TEXT,
    POSITION: LONG,
    **EXPORT_COLUMNS["orders"],
    "outcome": TEXT,
}


class OrderStateTable:
    """A stored table with the latest exported row for each order.

    ``outcome`` records the result of upserting that row: it ``inserted`` a new order, ``updated``
    a value, or left the order ``unchanged``. The first batch is the baseline and is all unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _ORDER_STATE_COLUMNS, ["order_id"])

    def upsert(self, orders: DataFrame) -> None:
        """Upsert a batch. Only a higher position replaces the whole row, so replays are no-ops."""
        batch_id = self._table.next_batch()
        state = struct(*EXPORT_COLUMNS["orders"])
        existing = self.read().select(
            "order_id", col(POSITION).alias("stored_pos"), state.alias("stored_state")
        )
        is_new = isnull("stored_pos")
        outcome = (
            when(is_new, "inserted" if batch_id > 1 else "unchanged")
            .when(state != col("stored_state"), "updated")
            .otherwise("unchanged")
        )
        upserts = (
            get_latest_order_rows(orders)
            .join(existing, "order_id", "left")
            .filter(is_new | (col(POSITION) > col("stored_pos")))
        )
        self._table.upsert(upserts.withColumn("outcome", outcome), batch_id)

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._table.read()
