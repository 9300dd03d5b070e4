"""Builders for the eight star schema tables and the denormalized sales table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.joins import star_join
from starmart.operators.packing import pack_ids, unpack_ids
from starmart.plans import dimensions
from starmart.plans.facts import build_payment_candidates, build_sale_candidates
from starmart.schemas import ADDRESS, POSITION
from starmart.session import run_concurrently
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage

# Columns no warehouse table uses. All customer and product columns are needed for validation.
_UNUSED_COLUMNS = (
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_item_id",
    "seller_id",
    "shipping_limit_date",
    "review_comment_title",
    "review_comment_message",
)


def prune_unused_columns(exports: Exports) -> Exports:
    """Drop unused columns from the exports so a load does not stage them."""
    return Exports(lambda source: exports[source].drop(*_UNUSED_COLUMNS))


def build_dimension_tables(exports: Exports) -> dict[str, DataFrame]:
    """Build the three dimension tables, keyed by name."""
    return {
        "dim_customers": dimensions.dim_customers(exports.customers),
        "dim_orders": dimensions.dim_orders(exports.orders),
        "dim_products": dimensions.dim_products(exports.products),
    }


def build_tables(exports: Exports) -> dict[str, DataFrame]:
    """Build the eight warehouse tables concurrently.

    The tables are staged, so checks and loads can read them repeatedly and see the same rows.
    """

    def stage_table(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: unpack_ids(stage(df, name))}

    results = run_concurrently(
        exports.orders.sparkSession,
        lambda: build_sale_candidates(exports).tables(),
        lambda: build_payment_candidates(exports).tables(),
        lambda: {"products_null": dimensions.products_null(exports.products)},
        *(
            partial(stage_table, name, df)
            for name, df in build_dimension_tables(exports.packed()).items()
        ),
    )
    return {name: df for tables in results for name, df in tables.items()}


def build_single_source_tables(exports: Exports) -> dict[str, DataFrame]:
    """Build the four tables that each depend on a single export, without surrogate ids."""
    incomplete_products = dimensions.find_incomplete_products(exports.products).drop(
        POSITION
    )
    return build_dimension_tables(exports) | {"products_null": incomplete_products}


def build_tables_without_ids(exports: Exports) -> dict[str, DataFrame]:
    """Build the eight tables for a single read, skipping surrogate ids, sorting and staging."""
    payments, sales = run_concurrently(
        exports.orders.sparkSession,
        lambda: build_payment_candidates(exports).unnumbered(),
        lambda: build_sale_candidates(exports).unnumbered(),
    )
    return build_single_source_tables(exports) | payments | sales


def denormalize_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per sale matching all dimensions, with address, category and purchase time."""
    tables = {name: pack_ids(df) for name, df in tables.items()}
    fact = tables["fato_sales"]
    # Join products last so each order's rows stay co-located and compress well until then.
    dimensions_by_key = {
        "customer_id": dimensions.get_earliest_purchase_times(tables["dim_orders"]),
        "customer_unique_id": tables["dim_customers"],
        "product_id": tables["dim_products"],
    }
    attributes = [*ADDRESS, "product_category_name", "order_purchase_timestamp"]
    return unpack_ids(star_join(fact, dimensions_by_key)).select(
        *fact.columns, *attributes
    )
