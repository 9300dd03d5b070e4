"""Predict which orders will get a low review score using logistic regression."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnull, lit, lower, trim

from starmart.functions.dates import to_calendar_date, start_of_day
from starmart.models.features import clipped_log1p, with_feature_vector
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_first
from starmart.plans.extracts import get_latest_order_rows
from starmart.schemas import LOW_SCORE
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage

_PURCHASED_AT_COLUMN = "order_purchase_timestamp"
_DELIVERED_AT_COLUMN = "order_delivered_customer_date"


def _build_order_dataset(exports: Exports) -> DataFrame:
    """Enrich dated orders with delivery times, item and payment totals, and first review score."""
    items = exports.order_items.groupBy("order_id").agg(
        count("*").alias("units"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    payments = exports.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    scores = dedupe_first(drop_nulls(exports.reviews, ["review_score"]), ["order_id"])
    orders = drop_nulls(get_latest_order_rows(exports.orders), [_PURCHASED_AT_COLUMN])
    for per_order in items, payments, scores.select("order_id", "review_score"):
        orders = orders.join(per_order, "order_id", "left")
    return orders.withColumns(
        {
            "days_late": datediff(
                to_calendar_date(_DELIVERED_AT_COLUMN),
                to_calendar_date("order_estimated_delivery_date"),
            ),
            "days_waited": datediff(
                to_calendar_date(_DELIVERED_AT_COLUMN),
                to_calendar_date(_PURCHASED_AT_COLUMN),
            ),
        }
    )


def _build_features() -> dict[str, Column]:
    numeric_cols = [
        "days_late",
        "days_waited",
        "units",
        "price",
        "freight",
        "paid",
        "installments",
    ]
    flags = {
        "is_late": col("days_late") > 0,
        "never_arrived": isnull(_DELIVERED_AT_COLUMN),
        "never_shipped": isnull("order_delivered_carrier_date"),
        "not_closed": lower(trim("order_status")) != "delivered",
    }
    return {
        **{name: clipped_log1p(name) for name in numeric_cols},
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def predict_low_scores(exports: Exports, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the probability of a low score for the rest.

    Reviews supply only the label. ``is_low`` holds the actual outcome, where known.
    """
    features = _build_features()
    orders = _build_order_dataset(exports).select(
        "order_id",
        (col("review_score") <= LOW_SCORE).alias("is_low"),
        (col(_PURCHASED_AT_COLUMN) < start_of_day(cutoff)).alias("is_past"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    orders = with_feature_vector(stage(orders, "order-features"), list(features))
    training = drop_nulls(orders.filter("is_past"), ["is_low"])
    training = training.withColumn("label", col("is_low").cast("double"))
    targets = orders.filter(~col("is_past"))

    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        predictions = targets.withColumn("prediction", lit(base_rate).cast("double"))
    else:
        # With about a dozen features, Newton's method needs far fewer passes than gradient descent.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2
        )
        predictions = regression.fit(training).transform(targets)
    return predictions.select(
        "order_id", "is_low", col("prediction").alias("low_probability")
    )
