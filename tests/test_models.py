"""Test that models beat naive baselines on held-out data and drop no rows from dirty input."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from starmart.definitions import get_sql_definition
from starmart.models import categories, queries
from starmart.models.forecast import forecast_daily_orders, forecast_totals
from starmart.models.freight import estimate_freight
from starmart.models.low_scores import predict_low_scores
from starmart.models.recommendations import PRIOR_PURCHASES
from starmart.models.segments import segment_customers
from starmart.sources.exports import read_exports
from tests.shops import tiny_shop
from tests.support import assert_same_rows, make_exports, read_shop, rows, sql, table

CUTOFF = datetime(2023, 10, 1)


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def shop(request):
    """Return a data directory and whether its data has learnable patterns."""
    return request.getfixturevalue(request.param), request.param == "sample_dir"


def test_category_imputation(spark, shop):
    data_dir, learnable = shop
    products_desc = sorted(
        read_shop(data_dir, "products"), key=lambda row: -row["row_pos"]
    )
    actual = {row["product_id"]: row["product_category_name"] for row in products_desc}
    actual.pop(None, None)
    targets = {
        key: c
        for key, c in actual.items()
        if c is None or key.endswith(("0", "1", "2"))
    }
    train_counts = Counter(c for key, c in actual.items() if key not in targets)

    result = queries.category_imputation(spark, data_dir).collect()
    assert rows(row[:2] for row in result) == rows(targets.items())
    assert {row.predicted_category for row in result} <= set(train_counts)
    if learnable:
        labeled = [row for row in result if row.actual_category is not None]
        baseline = np.mean(
            [
                row.actual_category == train_counts.most_common(1)[0][0]
                for row in labeled
            ]
        )
        accuracy = np.mean(
            [row.actual_category == row.predicted_category for row in labeled]
        )
        assert accuracy > baseline + 0.3


def test_category_predictions_ignore_held_out_labels_and_block_size(
    spark, sample_dir, monkeypatch
):
    products = read_exports(spark, sample_dir).products
    held_out = col("product_id") < "4"
    expected = categories.predict_categories(products, held_out).drop("actual_category")
    monkeypatch.setattr(categories, "_CATEGORIES_PER_BLOCK", 7)
    new_label = when(held_out, "leak").otherwise(col("product_category_name"))
    relabeled_df = products.withColumn("product_category_name", new_label)
    actual = categories.predict_categories(relabeled_df, held_out)
    assert rows(actual.drop("actual_category")) == rows(expected)


def test_low_score_prediction(spark, shop):
    data_dir, learnable = shop
    reviews_desc = sorted(
        read_shop(data_dir, "reviews"), key=lambda row: -row["row_pos"]
    )
    scored = [row for row in reviews_desc if row["review_score"] is not None]
    is_low = {row["order_id"]: row["review_score"] <= 2 for row in scored}
    recent_sql = f"{get_sql_definition('last_order_rows')} WHERE order_purchase_timestamp >= '{CUTOFF}'"

    result = queries.low_score_prediction(spark, data_dir).collect()
    expected = [
        (key, is_low.get(key))
        for key in sql(data_dir, recent_sql)["order_id"].to_pylist()
    ]
    assert rows(row[:2] for row in result) == rows(expected)
    assert all(0 <= row.low_probability <= 1 for row in result)
    if learnable:
        positive_probs = [row.low_probability for row in result if row.is_low]
        negative_probs = [row.low_probability for row in result if row.is_low is False]
        assert np.greater.outer(positive_probs, negative_probs).mean() > 0.7


def test_reviews_of_recent_orders_do_not_leak_into_predictions(spark, sample_dir):
    exports = read_exports(spark, sample_dir)
    predicted = predict_low_scores(exports, CUTOFF.date()).drop("is_low")
    masked_exports = exports.replace(
        reviews=exports.reviews.join(predicted, "order_id", "left_anti")
    )
    actual = dict(
        predict_low_scores(masked_exports, CUTOFF.date()).drop("is_low").collect()
    )
    assert actual == pytest.approx(dict(predicted.collect()), abs=1e-6)


def test_freight_estimate(spark, shop):
    data_dir, learnable = shop
    training, targets = [], []
    for item in read_shop(data_dir, "order_items"):
        is_before_cutoff = (item["shipping_limit_date"] or CUTOFF) < CUTOFF
        is_training = is_before_cutoff and item["freight_value"] is not None
        (training if is_training else targets).append(
            (item["row_pos"], item["freight_value"])
        )

    result = queries.freight_estimate(spark, data_dir).collect()
    assert rows(row[:2] for row in result) == rows(targets)
    assert all(0 <= row.predicted_freight < np.inf for row in result)
    if learnable:
        actual, predicted = np.array(
            [row[1:] for row in result if row[1] is not None], float
        ).T
        baseline = np.median([float(freight) for _, freight in training])
        assert (
            np.abs(actual - predicted).mean() < 0.6 * np.abs(actual - baseline).mean()
        )


def test_models_handle_little_or_no_training_data(spark):
    shop = tiny_shop()
    shop["order_items"][0]["shipping_limit_date"] = datetime(2018, 1, 6)
    exports = make_exports(spark, shop)

    def get_predictions(model, cutoff: date) -> set:
        return {row[-1] for row in model(exports, cutoff).collect()}

    assert get_predictions(predict_low_scores, date(2018, 1, 1)) == {None}
    assert get_predictions(predict_low_scores, date(2018, 1, 10)) == {0.0}
    assert get_predictions(estimate_freight, date(2018, 1, 1)) == {None}
    assert get_predictions(estimate_freight, date(2018, 1, 10)) == {1.0}


def test_customer_segments(spark, shop):
    data_dir, learnable = shop
    result = queries.customer_segments(spark, data_dir).collect()
    expected = rows(sql(data_dir, get_sql_definition("customer_rfm")))
    assert rows(row[:4] for row in result) == [row[:4] for row in expected]
    segments = np.array([row.segment for row in result])
    assert set(segments) == set(range(5))
    if learnable:
        points = np.log1p(np.array([row[1:4] for row in result], float).clip(0))
        points = (points - points.mean(0)) / points.std(0)
        centroids = np.array([points[segments == n].mean(0) for n in range(5)])
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert (nearest == segments).mean() > 0.98
        assert ((points - centroids[segments]) ** 2).sum() < 0.35 * (points**2).sum()
        assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("persons", [1, 3])
def test_identical_customers_share_a_segment(spark, persons):
    schema = "recency_days int, orders long, product_revenue decimal(20,2)"
    rfm_df = table(spark, schema, *[(3, 1, Decimal(-5))] * persons)
    assert [row.segment for row in segment_customers(rfm_df).collect()] == [0] * persons


def test_product_recommendations(spark, shop):
    data_dir, learnable = shop
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    category_by_product = {}
    for sale in sql(data_dir, get_sql_definition("sales_star")).to_pylist():
        split = purchased if sale["order_purchase_timestamp"] < CUTOFF else held_out
        split[sale["customer_unique_id"]].add(sale["product_id"])
        category_by_product[sale["product_id"]] = sale["product_category_name"]
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    demand = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    prior = PRIOR_PURCHASES / buyer_counts.total()

    def get_top_five(customer: str, category_counts: Counter) -> list[tuple]:
        candidates = buyer_counts.keys() - purchased[customer]
        affinity = {
            name: category_counts[name] / demand[name] + prior for name in demand
        }
        scored = [
            (-buyer_counts[p] * affinity[category_by_product[p]], p) for p in candidates
        ]
        return [
            (customer, rank, p, -score)
            for rank, (score, p) in enumerate(sorted(scored)[:5], start=1)
        ]

    def count_hits(recommendations: list[tuple]) -> int:
        return len(
            {
                customer
                for customer, _, product, _ in recommendations
                if product in held_out[customer]
            }
        )

    result = queries.product_recommendations(spark, data_dir).collect()
    profiles = {
        c: Counter(map(category_by_product.get, products))
        for c, products in purchased.items()
    }
    assert_same_rows(
        result, [row for c in purchased for row in get_top_five(c, profiles[c])]
    )
    if learnable:
        assert count_hits(result) >= 0.9 * count_hits(
            [row for c in purchased for row in get_top_five(c, Counter())]
        )


def test_daily_orders_forecast(spark, shop):
    data_dir, learnable = shop
    start = queries.FORECAST_START
    sales = pd.DataFrame(sql(data_dir, get_sql_definition("dated_sales")).to_pylist())
    daily_orders = sales.groupby(["customer_state", "purchase_date"]).order_id.nunique()
    counts = Counter(daily_orders.to_dict())
    states = {state for state, day in counts if day < start}
    horizon = [(state, start + timedelta(n)) for state in states for n in range(28)]

    result = queries.daily_orders_forecast(spark, data_dir).collect()
    assert rows(row[:3] for row in result) == rows(
        (*key, counts[key]) for key in horizon
    )
    assert all(0 <= row.forecast_orders < np.inf for row in result)
    if learnable:
        last_week = {
            day: start + timedelta((day - start).days % 7 - 7) for _, day in horizon
        }
        baseline_sse = sum(
            (counts[s, day] - counts[s, last_week[day]]) ** 2 for s, day in horizon
        )
        assert (
            sum((row.actual_orders - row.forecast_orders) ** 2 for row in result)
            < 0.8 * baseline_sse
        )


def test_forecast_preserves_weekly_seasonality_and_ignores_outlier():
    week = [100.0, 120, 110, 100, 90, 60, 50]
    history = np.array(week * 52)
    history[-10] = 2_000
    assert forecast_totals(history, 14) == pytest.approx(week * 2, rel=0.03)
    assert forecast_totals(np.array([4.0]), 2) == pytest.approx([4, 4])


def test_freight_on_or_after_cutoff_does_not_leak_into_training(spark, sample_dir):
    exports = read_exports(spark, sample_dir)
    is_recent = expr("shipping_limit_date >= TIMESTAMP_NTZ '2023-10-01 00:00:00'")
    freight = when(is_recent, Decimal("999.00")).otherwise(col("freight_value"))
    modified = exports.replace(
        order_items=exports.order_items.withColumn("freight_value", freight)
    )
    original_df, modified_df = (
        estimate_freight(e, CUTOFF.date()) for e in (exports, modified)
    )
    assert rows(original_df.select("freight_value")) != rows(
        modified_df.select("freight_value")
    )
    assert_same_rows(
        original_df.drop("freight_value"), modified_df.drop("freight_value")
    )


def test_orders_on_or_after_start_date_do_not_leak_into_forecast(spark):
    def run_forecast(future_orders: int) -> list[tuple]:
        start = date(2023, 6, 1)
        daily_orders = [
            (
                state,
                start + timedelta(day),
                base_orders + day % 7 if day < 0 else future_orders,
            )
            for state, base_orders in (("SP", 30), ("RJ", 10))
            for day in range(-70, 10)
        ]
        schema = "customer_state string, purchase_date date, orders long"
        result = forecast_daily_orders(table(spark, schema, *daily_orders), start)
        return rows(result.drop("actual_orders"))

    assert_same_rows(run_forecast(1), run_forecast(5_000))
