"""The three dimensions of the star schema, and the reject table for incomplete products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import fill_null
from starmart.operators.filters import drop_nulls, rows_with_nulls
from starmart.operators.groups import dedupe_first
from starmart.operators.ordering import add_dense_id
from starmart.schemas import (
    DIM_CUSTOMERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    POSITION,
    PRODUCTS_NULL,
)

# Placeholder for a missing category in the product reject table.
UNKNOWN_CATEGORY = "Desconhecido"


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension from each product's first row, unless its category is null."""
    return drop_nulls(
        dedupe_first(products, ["product_id"]).select(*DIM_PRODUCTS.columns)
    )


def dim_orders(orders: DataFrame) -> DataFrame:
    """Return the customer id and purchase time from each order's first row, if neither is null.

    Orders that share a ``customer_id`` produce duplicate keys, which the primary key check reports.
    """
    return drop_nulls(dedupe_first(orders, ["order_id"]).select(*DIM_ORDERS.columns))


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return each unique customer with the address from their first row without nulls."""
    deduped_df = dedupe_first(drop_nulls(customers), ["customer_unique_id"])
    return deduped_df.select(*DIM_CUSTOMERS.columns)


def get_earliest_purchase_times(order_dimension: DataFrame) -> DataFrame:
    """Return the earliest purchase time per ``customer_id``, so joins on it do not fan out."""
    earliest = F.min("order_purchase_timestamp").alias("order_purchase_timestamp")
    return order_dimension.groupBy("customer_id").agg(earliest)


def find_incomplete_products(products: DataFrame) -> DataFrame:
    """Return product rows with a null in any column, including measurements, with positions."""
    rejected_df = fill_null(
        rows_with_nulls(products), "product_category_name", UNKNOWN_CATEGORY
    )
    return rejected_df.select(POSITION, *PRODUCTS_NULL.data_columns)


def products_null(products: DataFrame) -> DataFrame:
    """Build the reject table of incomplete products, with surrogate ids in export order."""
    numbered_df = add_dense_id(
        find_incomplete_products(products), PRODUCTS_NULL.surrogate_id, [POSITION]
    )
    return numbered_df.select(*PRODUCTS_NULL.columns)
