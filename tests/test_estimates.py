"""Check that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starmart.definitions import get_sql_definition
from starmart.reports import estimates, queries
from tests.support import read_shop, sql


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    buyers = defaultdict(set)
    for sale in sql(data_dir, get_sql_definition("dated_sales")).to_pylist():
        group_key = sale["product_category_name"], sale["purchase_month"]
        buyers[group_key].add(sale["customer_unique_id"])

    result = sorted(queries.approx_distinct_buyers(spark, data_dir).collect())
    assert [row[:2] for row in result] == sorted(buyers)
    cumulative_buyers = defaultdict(set)
    for category, month, monthly_estimate, cumulative_estimate in result:
        cumulative_buyers[category] |= buyers[category, month]
        exact_counts = [len(buyers[category, month]), len(cumulative_buyers[category])]
        assert [monthly_estimate, cumulative_estimate] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
        assert monthly_estimate >= 1


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for row in sql(data_dir, get_sql_definition("dim_payments")).to_pylist():
        amounts[row["payment_type"]].append(row["value_type_payment"])

    result = queries.approx_paid_value_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 5 * len(amounts)
    for payment_type, percentile, order_count, value in result:
        sorted_amounts = sorted(amounts[payment_type])
        assert order_count == len(sorted_amounts) and value in sorted_amounts
        tolerance = 0.002 * order_count + 1
        min_rank = bisect_left(sorted_amounts, value) + 1
        max_rank = bisect_right(sorted_amounts, value)
        assert (
            min_rank - tolerance
            <= percentile * order_count / 100
            <= max_rank + tolerance
        )


def test_best_sellers_match_exact_heavy_hitters(spark, data_dir):
    units = Counter(row["product_id"] for row in read_shop(data_dir, "order_items"))
    del units[None]
    expected = {
        (key, n, units.total()) for key, n in units.items() if n * 500 >= units.total()
    }
    assert (
        set(map(tuple, queries.approx_best_sellers(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("at", ["id < 100", "id >= 49900", "id % 500 = 0"])
def test_finds_best_seller_at_threshold_with_long_tail_in_any_row_order(spark, at):
    items_df = spark.range(50_000).selectExpr(
        f"if({at}, 'best', string(id)) AS product_id"
    )
    assert estimates.find_best_sellers(items_df).collect() == [("best", 100, 50_000)]
