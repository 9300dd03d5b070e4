"""Model tables and extracts, computed from the typed exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import drop_columns, union_by_name, union_with_label
from starmart.operators.filters import exclude_values, filter_by_value, split_by_value
from starmart.operators.groups import find_duplicate_rows
from starmart.plans import dimensions, extracts, facts, order_model, star
from starmart.sources.exports import read_export, read_exports
from starmart.storage.files import STORED_CODEC, write_outputs
from starmart.storage.scratch import new_output_folder, stage


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: each product with its category."""
    return dimensions.dim_products(read_export(spark, data_dir, "products"))


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension: each order's customer id and purchase time."""
    return dimensions.dim_orders(read_export(spark, data_dir, "orders"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each unique customer with their first complete address."""
    return dimensions.dim_customers(read_export(spark, data_dir, "customers"))


def fato_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact with surrogate ids: one row per order, payment type and product."""
    return facts.build_payment_candidates(read_exports(spark, data_dir)).fact()


def fato_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with surrogate ids: one row per order, product and review row."""
    return facts.build_sale_candidates(read_exports(spark, data_dir)).fact()


def products_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows with a null in any column, for inspection."""
    return dimensions.products_null(read_export(spark, data_dir, "products"))


def sales_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rejected for a missing item, review, category or customer."""
    return facts.build_sale_candidates(read_exports(spark, data_dir)).rejects()


def payments_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments rejected for a missing order, item, category or customer."""
    return facts.build_payment_candidates(read_exports(spark, data_dir)).rejects()


def sales_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact joined to its dimensions as one wide table for dashboards."""
    exports = read_exports(spark, data_dir)
    fact = facts.build_sale_candidates(exports).fact()
    denormalized = star.denormalize_sales(
        {**star.build_dimension_tables(exports.packed()), "fato_sales": fact}
    )
    output_dir = output_dir or new_output_folder(spark, "sales_star")
    denormalized.write.parquet(output_dir, compression=STORED_CODEC)
    return spark.read.schema(denormalized.schema).parquet(output_dir)


def dim_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with one row per purchase day."""
    return order_model.dim_calendar_day(read_export(spark, data_dir, "orders"))


def dim_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with one row per purchase hour."""
    return order_model.dim_calendar_hour(read_export(spark, data_dir, "orders"))


def dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension: payment total and count per order and type."""
    return order_model.dim_payments(read_export(spark, data_dir, "payments"))


def dim_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review dimension: one score per review id."""
    return order_model.dim_review(read_export(spark, data_dir, "reviews"))


def dim_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase-time dimension, keyed by order id."""
    return order_model.dim_order_times(read_export(spark, data_dir, "orders"))


def dim_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with the address used for each order."""
    return order_model.dim_order_customers(read_export(spark, data_dir, "customers"))


def fato_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact: totals, amount paid and installments per order, review and product."""
    exports = read_exports(spark, data_dir)
    sales = facts.build_sale_candidates(exports).unnumbered()["fato_sales"]
    return order_model.fato_orders(sales, exports.payments)


def fato_itens_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact: unit price, freight, quantity and the product's mean score."""
    sales = facts.build_sale_candidates(read_exports(spark, data_dir)).unnumbered()[
        "fato_sales"
    ]
    return order_model.fato_itens_orders(stage(sales, "sales"))


def split_items_on_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order items by whether they have a product category, labelling each in ``side``.

    If ``output_dir`` is set, the two outputs are also written there as separate tables.
    """
    exports = read_exports(spark, data_dir)
    clean, rejected = extracts.split_items_by_category_presence(
        exports.order_items, exports.products
    )
    outputs = {"clean": clean, "rejected": rejected}
    if output_dir:
        write_outputs(outputs, output_dir)
    return union_with_label(outputs, "side").select(*clean.columns, "side")


def split_orders_by_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split canceled, shipped, unavailable and invoiced orders by status and return their union.

    If ``output_dir`` is set, each output is also written there as a separate table, even if empty.
    """
    orders = read_export(spark, data_dir, "orders")
    outputs = split_by_value(orders, "order_status", extracts.UNDELIVERED_STATUSES)
    if output_dir:
        write_outputs(outputs, output_dir)
    return union_by_name(outputs.values())


def exclude_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out canceled, shipped, unavailable and invoiced orders and drop the status column."""
    orders = read_export(spark, data_dir, "orders")
    filtered_orders = exclude_values(
        orders, "order_status", extracts.UNDELIVERED_STATUSES
    )
    return drop_columns(filtered_orders, ["order_status"])


def order_lookup(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return all item rows of one order for a spot check, defaulting to the largest order."""
    items = read_export(spark, data_dir, "order_items")
    lookup_id = extracts.find_largest_order_id(items) if order_id is None else order_id
    return filter_by_value(items, "order_id", lookup_id)


def repeated_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all review rows with a duplicate review id."""
    return find_duplicate_rows(read_export(spark, data_dir, "reviews"), ["review_id"])


def item_rows_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item row with the totals and unit count for its order and product."""
    return extracts.items_with_totals(read_export(spark, data_dir, "order_items"))


def order_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units of each product in each order."""
    lines = facts.aggregate_order_lines(read_export(spark, data_dir, "order_items"))
    return lines.select("order_id", "product_id", "itens_per_order")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price, freight and amount payable for each order."""
    return extracts.order_totals(read_export(spark, data_dir, "order_items"))


def payment_hex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment row with a 32-digit hex surrogate key."""
    return extracts.payments_with_hex_ids(read_export(spark, data_dir, "payments"))
