"""Customer reports: cohort retention and RFM (recency, frequency, monetary) scoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    months_between,
    unix_date,
    when,
)

from starmart.functions.amounts import money_sum, safe_divide
from starmart.operators.ordering import add_running_totals
from starmart.plans.grains import Sales
from starmart.reports.sales import orders_by
from starmart.storage.scratch import stage

_CUSTOMER_KEY = "customer_unique_id"
_RFM_BUCKETS = 5


def cohort_retention(sales: Sales) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    # collect_set stays small: at most one element per calendar month, regardless of order count.
    customer_months = (
        orders_by(sales, [_CUSTOMER_KEY, "purchase_month"])
        .groupBy(_CUSTOMER_KEY)
        .agg(collect_set("purchase_month").alias("months"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        customer_months.withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
        .select("cohort_month", months_since, "active_customers")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohorts = active_counts.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    )
    return cohorts.withColumn(
        "retention", safe_divide("active_customers", "cohort_size")
    )


def compute_rfm_measures(sales: Sales) -> DataFrame:
    """Compute each customer's recency, order count and revenue.

    Recency is the number of days from their last purchase to the latest purchase in the dataset.
    """
    customers = (
        orders_by(sales, [_CUSTOMER_KEY, "purchase_date"])
        .groupBy(_CUSTOMER_KEY)
        .agg(
            F.max("purchase_date").alias("last_day"),
            count("*").alias("orders"),
            money_sum("price_total").alias("product_revenue"),
        )
    )
    customers = stage(customers, "persons")
    as_of_day = customers.agg(F.max(unix_date("last_day"))).first()[0]
    recency = (lit(as_of_day) - unix_date("last_day")).cast("int").alias("recency_days")
    return customers.select(_CUSTOMER_KEY, recency, "orders", "product_revenue")


def add_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores to the output of ``compute_rfm_measures``.

    Each score is a quintile, 1 + floor(5 * share of customers with a strictly worse value), so ties
    get the same score. This needs only four exact cut points per measure, not a rank per customer.
    """
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("product_revenue"),
    }
    values = measures.select(
        *(expr.alias(name) for name, expr in ranking_exprs.items())
    )
    counts = (
        values.unpivot([], list(ranking_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    num_customers = max(measures.count(), 1)

    # Each measure has one value per customer, so the modulo resets the running count per measure.
    cumulative = add_running_totals(counts, ["score", "merit"], {"end": "count"})
    num_below = (col("end") - col("count")) % num_customers
    quintile = call_function("div", num_below * _RFM_BUCKETS, lit(num_customers)).alias(
        "fifths"
    )
    cut_points = cumulative.groupBy("score", quintile).agg(F.min("merit")).collect()

    def build_score(name: str) -> Column:
        score = lit(1)
        for _, bucket, lower_bound in sorted(
            row for row in cut_points if row.score == name
        ):
            score = when(ranking_exprs[name] >= lower_bound, 1 + bucket).otherwise(
                score
            )
        return score

    return measures.withColumns({name: build_score(name) for name in ranking_exprs})
