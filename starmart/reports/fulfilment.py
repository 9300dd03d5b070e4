"""Delivery delay and seller performance reports. Both use the latest row for each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from starmart.functions.amounts import money_sum, safe_divide
from starmart.functions.dates import to_calendar_date
from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.plans.extracts import get_latest_order_rows
from starmart.plans.grains import aggregate_review_scores
from starmart.sources.exports import Exports


def _orders_with_review_scores(exports: Exports) -> DataFrame:
    """Full outer join each order's latest row with its aggregated review scores."""
    return get_latest_order_rows(exports.orders).join(
        aggregate_review_scores(exports.reviews), "order_id", "full"
    )


def delivery_delay_scores(exports: Exports) -> DataFrame:
    """Aggregate review scores by delivery delay, in calendar days past the estimated date."""
    delivered = "order_delivered_customer_date"
    estimated = "order_estimated_delivery_date"
    return (
        drop_nulls(_orders_with_review_scores(exports), [delivered, estimated])
        .groupBy(
            datediff(to_calendar_date(delivered), to_calendar_date(estimated)).alias(
                "days_late"
            )
        )
        .agg(
            count("*").alias("orders"),
            coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
            safe_divide(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
            safe_divide(F.sum("low_scores"), F.sum("reviews")).alias("low_score_share"),
        )
    )


def seller_scorecard(exports: Exports) -> DataFrame:
    """Compute each seller's volume, revenue, units shipped late and average review score."""
    items = drop_nulls(exports.order_items, ["seller_id"])
    is_late = col("shipping_limit_date") < col("order_delivered_carrier_date")
    per_order = (
        skew_join(items, _orders_with_review_scores(exports), "order_id", "left")
        .groupBy("seller_id", "order_id", "score_sum", "reviews")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("price"),
            count_if(is_late).alias("late_units"),
        )
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        count("order_id").alias("orders"),
        money_sum("price").alias("product_revenue"),
        F.sum("late_units").alias("late_units"),
        safe_divide(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
    )
