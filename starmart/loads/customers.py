"""Incremental loads of the customer dimension, and SCD Type 2 customer address history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lit, struct

from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.operators.ordering import with_adjacent_value
from starmart.operators.skew import find_hot_keys
from starmart.plans.dimensions import (
    dim_customers,
    dim_orders,
    get_earliest_purchase_times,
)
from starmart.schemas import ADDRESS, DIM_CUSTOMERS, INTEGER, POSITION
from starmart.storage.batches import BatchTable

_PERSON_KEY = "customer_unique_id"


class CustomerDimension:
    """An insert-only customer dimension that keeps the first address seen for each person."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, path, {**DIM_CUSTOMERS.stored_types, "delivery": INTEGER}
        )

    def merge(self, customers: DataFrame, delivery_no: int) -> None:
        """Insert the export's customers that are not stored yet. Replays are idempotent."""
        new_customers = dim_customers(customers).join(
            self.read(), _PERSON_KEY, "left_anti"
        )
        inserts = new_customers.withColumn("delivery", lit(delivery_no).cast(INTEGER))
        self._table.append(inserts, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return one row per person, with the ``delivery`` that inserted it."""
        return self._table.read()


def build_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each person's SCD Type 2 address history, with version numbers and validity periods.

    A customer record is effective from its earliest purchase. Returning to a previous address
    starts a new version. The latest version has a null ``valid_to`` and is marked as current.
    """
    (hot_keys,) = find_hot_keys((drop_nulls(customers, [_PERSON_KEY]), _PERSON_KEY))
    order_by = ["valid_from", POSITION]
    purchase_times = get_earliest_purchase_times(dim_orders(orders))
    addresses = skew_join(drop_nulls(customers), purchase_times, "customer_id").select(
        _PERSON_KEY,
        POSITION,
        col("order_purchase_timestamp").alias("valid_from"),
        struct(*ADDRESS).alias("address"),
    )
    address_changes = (
        with_adjacent_value(addresses, _PERSON_KEY, order_by, "address", -1, hot_keys)
        .filter(~equal_null("address", "neighbour"))
        .select(*addresses.columns)
    )
    return with_adjacent_value(
        address_changes, _PERSON_KEY, order_by, "valid_from", 1, hot_keys
    ).select(
        _PERSON_KEY,
        col("place").cast(INTEGER).alias("version_no"),
        "address.*",
        "valid_from",
        col("neighbour").alias("valid_to"),
        isnull("neighbour").alias("is_current"),
    )
