"""Reconciliation reports for rows and amounts excluded from the fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from starmart.functions.amounts import money_sum, coalesce_amount
from starmart.functions.nulls import any_null, null_column_names
from starmart.operators.columns import union_with_label
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_first
from starmart.operators.joins import skew_join
from starmart.plans.grains import (
    get_categorised_products,
    get_identified_customers,
    aggregate_review_scores,
)
from starmart.schemas import COPIES, POSITION
from starmart.sources.exports import Exports


def summarize_reject_reasons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected sales and payment rows, and their orders, by combination of null columns.

    The inputs are summary tables, in which each row is weighted by its ``copies`` column.
    """
    rejects = {
        name: tables[name].select(
            null_column_names(tables[name].columns).alias("missing_columns"),
            "order_id",
            COPIES,
        )
        for name in ("sales_null", "payments_null")
    }
    return (
        union_with_label(rejects, "table_name")
        .groupBy("table_name", "missing_columns")
        .agg(
            F.sum(COPIES).alias("row_count"), count_distinct("order_id").alias("orders")
        )
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no items, no payments, or payments that differ from price plus freight."""
    due = items.select("order_id", "price", "freight_value", lit(True).alias("is_item"))
    paid = payments.select("order_id", "payment_value", lit(False).alias("is_item"))
    ledger = due.unionByName(paid, allowMissingColumns=True).filter(
        isnotnull("order_id")
    )
    order_totals = ledger.groupBy("order_id").agg(
        coalesce_amount(money_sum("price") + money_sum("freight_value")).alias(
            "amount_due"
        ),
        money_sum("payment_value").alias("amount_paid"),
        bool_or("is_item").alias("some_items"),
        bool_and("is_item").alias("only_items"),
    )
    difference = coalesce_amount(col("amount_paid") - col("amount_due"))
    finding = (
        when(~col("some_items"), "no_items")
        .when(col("only_items"), "unpaid")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    findings = order_totals.withColumns({"difference": difference, "finding": finding})
    return findings.filter(isnotnull("finding")).drop("some_items", "only_items")


def summarize_duplicate_amounts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose totals are inflated by duplicate item or payment rows.

    The fact tables count every row. This reports the duplicates and the amounts they add.
    """

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        data_cols = [name for name in df.columns if name != POSITION]
        counts = (
            drop_nulls(df, ["order_id"])
            .groupBy(*data_cols)
            .agg((count("*") - 1).alias(count_col))
        )
        return counts.filter(col(count_col) > 0)

    duplicate_units = col("units")
    duplicate_payments = col("payments")
    return (
        count_duplicates(items, "units")
        .unionByName(count_duplicates(payments, "payments"), allowMissingColumns=True)
        .fillna(0, ["units", "payments"])
        .groupBy("order_id")
        .agg(
            F.sum(duplicate_units).alias("resent_units"),
            money_sum(duplicate_units * col("price")).alias("excess_price"),
            money_sum(duplicate_units * col("freight_value")).alias("excess_freight"),
            F.sum(duplicate_payments).alias("resent_payments"),
            money_sum(duplicate_payments * col("payment_value")).alias("excess_paid"),
        )
    )


def _flag_matching_keys(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true where the key exists in ``lookup`` and null otherwise."""
    return skew_join(
        df, lookup.select(key, lit(True).alias(flag_col)).distinct(), key, "left"
    )


def reconcile_revenue(exports: Exports) -> DataFrame:
    """Aggregate units and amounts by outcome: in the fact table, rejected, no order or null key.

    Each sold unit is counted once. An order line reaches the fact table if it has a complete match
    in every joined table. Checking that is equivalent to building the fact, without join fan-out.
    """
    line_key = ["order_id", "product_id"]
    lines = exports.order_items.groupBy(*line_key).agg(
        min_by(~any_null(["price", "freight_value"]), POSITION).alias("is_priced"),
        count("*").alias("units"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"),
    )
    lines = _flag_matching_keys(
        lines, get_categorised_products(exports), "product_id", "has_category"
    )

    orders = dedupe_first(exports.orders, ["order_id"])
    orders = orders.join(aggregate_review_scores(exports.reviews), "order_id", "left")
    orders = _flag_matching_keys(
        orders, get_identified_customers(exports), "customer_id", "has_person"
    )
    orders = orders.select(
        "order_id", (~any_null(["reviews", "has_person"])).alias("is_complete")
    )

    outcome = (
        when(any_null(line_key), "null_key")
        .when(isnull("is_complete"), "no_order")
        .when(col("is_complete") & col("is_priced") & col("has_category"), "in_fact")
        .otherwise("rejected")
    )
    return (
        skew_join(lines, orders, "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("units").alias("units"),
            money_sum("price").alias("product_revenue"),
            money_sum("freight_value").alias("shipping_cost"),
        )
    )
