"""Dashboard metrics computed from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from starmart.operators.filters import drop_nulls
from starmart.plans.grains import Sales
from starmart.reports.sales import orders_by

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5_000


def estimate_distinct_buyers(sales: Sales) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers for each category.

    Repeat buyers make monthly counts non-additive, so cumulative counts merge the sketches instead.
    """
    category = "product_category_name"
    month = "purchase_month"
    # Hash the id first, because the sketch ignores empty strings.
    buyer_hash = xxhash64("customer_unique_id")
    sketches = (
        orders_by(sales, [category, month, "customer_unique_id"])
        .groupBy(category, month)
        .agg(hll_sketch_agg(buyer_hash, _REGISTER_BITS).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(category).orderBy(month)
    )
    return sketches.select(
        category,
        month,
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def estimate_paid_value_quantiles(
    payment_totals: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the amount paid per order by payment type, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = payment_totals.groupBy("payment_type").agg(
        count("*").alias("orders"),
        percentile_approx("value_type_payment", fractions, _QUANTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    exploded = summaries.select(
        "*", percentile_entries.alias("percentile", "paid_value")
    )
    return exploded.select("payment_type", "percentile", "orders", "paid_value")


def find_best_sellers(items: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return products that account for at least ``1 / inverse_support`` of all units sold.

    A frequent-items sketch yields a bounded candidate list with no false negatives. Only the
    candidates are counted exactly, so the long tail of the catalogue is never shuffled.
    """
    sold_units = drop_nulls(items.select("product_id"))
    candidates = sold_units.freqItems(
        ["product_id"], support=0.5 / inverse_support
    ).first()[0]
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = sold_units.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("units")
    )
    return (
        drop_nulls(counts)
        .withColumn("total_units", sold_units.agg(count("*")).scalar())
        .filter(col("units") * inverse_support >= col("total_units"))
    )
