"""Sales metrics by dimension: orders, units, revenue, shipping, payments, score, installments."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit

from starmart.functions.amounts import money_sum, safe_divide
from starmart.operators.packing import pack_ids, unpack_ids
from starmart.plans.grains import Sales, payments_from_tables

# Grouping columns that come from the order lines. All others come from the customer record.
_LINE_ATTRIBUTES = ("product_id", "product_category_name")
PERSPECTIVES = (
    *_LINE_ATTRIBUTES,
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "purchase_month",
    "purchase_date",
    "purchase_hour",
    "payment_type",
)

ITEM_METRICS = ("orders", "units", "product_revenue", "shipping_cost")
ALL_METRICS = (*ITEM_METRICS, "paid_value", "avg_score", "avg_installments")


def _line_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("itens_per_order", "price_total", "freight_total")
    ]


def _metric_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Return the metrics' aggregate expressions, which assume one row per order in each group."""
    aggregates = {
        "orders": count("*"),
        "units": coalesce(F.sum("itens_per_order"), lit(0)),
        "product_revenue": money_sum("price_total"),
        "shipping_cost": money_sum("freight_total"),
        "paid_value": money_sum("paid_value"),
        "avg_score": safe_divide(F.sum("score_sum"), F.sum("reviews")),
        "avg_installments": safe_divide(
            F.sum("payment_installments"), F.sum("payment_types")
        ),
    }
    return [aggregates[name].alias(name) for name in metrics]


def orders_by(sales: Sales, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per order and group, with the order's line totals for that group."""
    line_cols = [name for name in group_cols if name in _LINE_ATTRIBUTES]
    customer_cols = [name for name in group_cols if name not in _LINE_ATTRIBUTES]
    customers = sales.persons.select("customer_id", *customer_cols).distinct()
    lines = sales.lines
    if "product_id" not in line_cols:
        if line_cols and "order_id" in sales.even_keys:
            # Repartition so that the aggregation and the join to orders share one shuffle.
            lines = lines.repartition("order_id")
        lines = lines.groupBy("order_id", *line_cols).agg(*_line_aggregates())
    if not line_cols:
        # Both sides have one row per order and are co-partitioned, so this join needs no shuffle.
        return sales.join(
            sales.orders.join(lines, "order_id"), customers, "customer_id"
        )
    return sales.join(
        lines, sales.join(sales.orders, customers, "customer_id"), "order_id"
    )


def sales_by(
    sales: Sales, group_cols: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Aggregate the metrics by ``group_cols`` without double counting within a group.

    An order's full ``paid_value`` is attributed to every group it belongs to, so that column is not
    additive across products or categories. Units, revenue and shipping are additive.
    """
    return (
        orders_by(sales, group_cols)
        .groupBy(*group_cols)
        .agg(*_metric_aggregates(metrics))
    )


def sales_by_payment_type(sales: Sales, payments: DataFrame) -> DataFrame:
    """Aggregate all metrics by payment type, given one payment fact row per order and type.

    An order with several payment types has all its items attributed to each type, so ``paid_value``
    is additive across rows but the item totals are not.
    """
    lines = sales.lines.groupBy("order_id").agg(*_line_aggregates())
    scores = sales.orders.select("order_id", "customer_id", "score_sum", "reviews")
    customer_ids = sales.persons.select("customer_id").distinct()
    orders = sales.join(
        scores.join(lines, "order_id"), customer_ids, "customer_id", "left_semi"
    )
    payment_totals = payments.withColumnRenamed("value_type_payment", "paid_value")
    payment_totals = payment_totals.withColumn("payment_types", lit(1))
    joined = sales.join(payment_totals, orders, "order_id", "left")
    return joined.groupBy("payment_type").agg(*_metric_aggregates(ALL_METRICS))


def warehouse_sales_by(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate all metrics from a loaded warehouse by a subset of the ``PERSPECTIVES`` columns.

    ``payment_type`` cannot be combined with other grouping columns.
    """
    tables = {name: pack_ids(df) for name, df in tables.items()}
    sales = Sales.from_tables(tables)
    if "payment_type" not in group_cols:
        return unpack_ids(sales_by(sales.with_dimensions(tables), group_cols))
    if len(group_cols) > 1:
        raise ValueError("payment_type cannot be combined with other perspectives")
    return sales_by_payment_type(sales, payments_from_tables(tables))


def sales_cube(sales: Sales) -> DataFrame:
    """Compute totals for every grouping set of state, category and month. Null means "all".

    An order can span categories, and also states through a shared customer record, so those
    subtotals are built per order before aggregating. It has only one month, so months are additive.
    """
    state = "customer_state"
    category = "product_category_name"
    month = "purchase_month"
    metrics = (*ITEM_METRICS, "paid_value")

    def add_rollup_rows(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, explode(array(column, lit(None))))

    expanded = replace(
        sales,
        persons=add_rollup_rows(sales.persons, state),
        lines=add_rollup_rows(sales.lines, category),
    )
    monthly = sales_by(expanded, [state, category, month], metrics)
    sums = [
        F.sum(name).cast(monthly.schema[name].dataType).alias(name) for name in metrics
    ]
    return add_rollup_rows(monthly, month).groupBy(state, category, month).agg(*sums)
