"""Jobs that train models on the typed exports in a data directory and apply them to unseen data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from starmart.models.categories import predict_categories
from starmart.models.forecast import forecast_daily_orders
from starmart.models.freight import estimate_freight
from starmart.models.low_scores import predict_low_scores
from starmart.models.recommendations import get_purchases_before, recommend
from starmart.models.segments import segment_customers
from starmart.plans.grains import build_star_sales
from starmart.reports.customers import compute_rfm_measures
from starmart.reports.sales import sales_by
from starmart.sources.exports import read_export, read_exports

TRAINING_CUTOFF = date(2023, 10, 1)
FORECAST_START = date(2023, 12, 4)
HELD_OUT_ID_SUFFIXES = ("0", "1", "2")


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout test set."""
    is_holdout = substring("product_id", -1, 1).isin(*HELD_OUT_ID_SUFFIXES)
    return predict_categories(read_export(spark, data_dir, "products"), is_holdout)


def low_score_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent order's low-score probability from its delivery, items and payments."""
    return predict_low_scores(read_exports(spark, data_dir), cutoff)


def freight_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the shipping cost of recent units and units with missing freight."""
    return estimate_freight(read_exports(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, order count and revenue (RFM)."""
    return segment_customers(
        compute_rfm_measures(build_star_sales(read_exports(spark, data_dir)))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five unpurchased products to each customer with a purchase before ``cutoff``."""
    return recommend(
        get_purchases_before(build_star_sales(read_exports(spark, data_dir)), cutoff)
    )


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per state."""
    sales = build_star_sales(read_exports(spark, data_dir))
    daily_orders = sales_by(sales, ["customer_state", "purchase_date"], ["orders"])
    return forecast_daily_orders(daily_orders, start_date)
