"""Sales reports, computed from the typed exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.grains import Sales, payments_from_exports, build_star_sales
from starmart.plans.order_model import dim_order_customers, dim_payments
from starmart.reports import (
    customers,
    estimates,
    fulfilment,
    payments,
    products,
    sales,
    trends,
)
from starmart.sources.exports import read_export, read_exports


def _fact(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.from_exports(read_exports(spark, data_dir))


def _read_star_sales(spark: SparkSession, data_dir: str) -> Sales:
    return build_star_sales(read_exports(spark, data_dir))


def sales_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, product revenue and shipping cost by state and category."""
    group_cols = ["customer_state", "product_category_name"]
    return sales.sales_by(
        _read_star_sales(spark, data_dir), group_cols, sales.ITEM_METRICS
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by unique customer."""
    return sales.sales_by(_fact(spark, data_dir), ["customer_unique_id"])


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by product."""
    return sales.sales_by(_fact(spark, data_dir), ["product_id"])


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by product category."""
    return sales.sales_by(_read_star_sales(spark, data_dir), ["product_category_name"])


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by the state in each customer's first complete address."""
    return sales.sales_by(_read_star_sales(spark, data_dir), ["customer_state"])


def sales_by_shipping_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by the state in each order's shipping address."""
    addresses = dim_order_customers(read_export(spark, data_dir, "customers"))
    sales_with_addresses = _fact(spark, data_dir).with_order_addresses(addresses)
    return sales.sales_by(sales_with_addresses, ["customer_state"])


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by purchase date."""
    return sales.sales_by(_read_star_sales(spark, data_dir), ["purchase_date"])


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by hour of day."""
    return sales.sales_by(_read_star_sales(spark, data_dir), ["purchase_hour"])


def sales_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales metrics by payment type."""
    exports = read_exports(spark, data_dir)
    return sales.sales_by_payment_type(
        Sales.from_exports(exports), payments_from_exports(exports)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals and subtotals for every combination of state, category and month."""
    return sales.sales_cube(_read_star_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category, with their share of its revenue."""
    return products.top_products_per_category(_read_star_sales(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative shares."""
    return products.revenue_concentration(_fact(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by category, with month-over-month and year-over-year ratios."""
    return trends.category_monthly_growth(_read_star_sales(spark, data_dir))


def state_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by state, with 7-day and 30-day rolling totals."""
    return trends.state_rolling_revenue(_read_star_sales(spark, data_dir))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders and amounts by payment type and installment count."""
    return payments.installment_mix(
        payments_from_exports(read_exports(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.cohort_retention(_read_star_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.add_rfm_scores(
        customers.compute_rfm_measures(_read_star_sales(spark, data_dir))
    )


def delivery_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores by delivery delay in days."""
    return fulfilment.delivery_delay_scores(read_exports(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's volume, revenue, missed shipping deadlines and review score."""
    return fulfilment.seller_scorecard(read_exports(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers for each category."""
    return estimates.estimate_distinct_buyers(_read_star_sales(spark, data_dir))


def approx_paid_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amount paid per order by payment type."""
    return estimates.estimate_paid_value_quantiles(
        dim_payments(read_export(spark, data_dir, "payments"))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that each account for at least 0.2% of all units sold."""
    return estimates.find_best_sellers(read_export(spark, data_dir, "order_items"))
