"""Working extracts of the raw exports: per-order totals, splits and spot checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from starmart.operators.columns import sum_columns, with_hex_id
from starmart.operators.filters import drop_nulls, split_on_null
from starmart.operators.groups import (
    dedupe_last,
    aggregate_group_totals,
    with_group_totals,
)
from starmart.operators.joins import skew_join
from starmart.plans.dimensions import dim_products
from starmart.schemas import EXPORT_COLUMNS, MONEY_TOTAL, POSITION

# Order statuses that analysts review separately.
UNDELIVERED_STATUSES = ("canceled", "shipped", "unavailable", "invoiced")

_ITEM_SUMS = {"price_total": "price", "freight_total": "freight_value"}


def get_latest_order_rows(orders: DataFrame) -> DataFrame:
    """Return the current state of each order: the last row exported for its ``order_id``."""
    return dedupe_last(drop_nulls(orders, ["order_id"]), ["order_id"])


def split_items_by_category_presence(
    items: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split order items into those with a product category and those without."""
    item_prices = items.select(POSITION, "order_id", "product_id", "price")
    enriched_items = skew_join(
        item_prices, dim_products(products), "product_id", "left"
    )
    return split_on_null(enriched_items, "product_category_name")


def items_with_totals(items: DataFrame) -> DataFrame:
    """Add the price total, freight total and item count per order and product to each item."""
    item_prices = items.select(
        POSITION, "order_id", "product_id", "price", "freight_value"
    )
    counts = {"itens_per_order": "product_id"}
    return with_group_totals(
        item_prices, ["order_id", "product_id"], _ITEM_SUMS, counts
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Total price and freight per order. Their sum, ``paid_value``, is the amount payable."""
    totals = aggregate_group_totals(items, ["order_id"], _ITEM_SUMS)
    payable_df = sum_columns(totals, "price_total", "freight_total", "paid_value")
    return payable_df.withColumn("paid_value", col("paid_value").cast(MONEY_TOTAL))


def find_largest_order_id(items: DataFrame) -> str | None:
    """Return the id of the order with the most item rows, or ``None`` if there are no orders.

    Ties are broken by the smallest id.
    """
    item_counts = drop_nulls(items, ["order_id"]).groupBy("order_id").count()
    largest = item_counts.orderBy(desc("count"), "order_id").first()
    return largest.order_id if largest else None


def payments_with_hex_ids(payments: DataFrame) -> DataFrame:
    """Add a unique ``payments_id`` to each payment row, in the same hex format as natural ids."""
    payments_with_ids = with_hex_id(payments, "payments_id", [POSITION, "order_id"])
    return payments_with_ids.select(
        POSITION, "payments_id", *EXPORT_COLUMNS["payments"]
    )
