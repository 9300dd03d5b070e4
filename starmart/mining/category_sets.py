"""Frequent itemset mining over the product categories in each order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array

from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.storage.scratch import stage

_CATEGORY_COLUMN = "product_category_name"


def order_categories(items: DataFrame, product_dimension: DataFrame) -> DataFrame:
    """Return the distinct (order, product category) pairs."""
    enriched_items = skew_join(
        drop_nulls(items, ["order_id"]), product_dimension, "product_id"
    )
    return enriched_items.select("order_id", _CATEGORY_COLUMN).distinct()


def frequent_category_sets(
    order_categories_df: DataFrame, min_orders: int = 5, support_denominator: int = 2000
) -> DataFrame:
    """Return the frequent itemsets of two or more categories.

    An itemset needs at least ``min_orders`` orders and a support of ``1 / support_denominator``.
    ``order_categories_df`` is the result of ``order_categories``. Infrequent categories cannot be
    part of a frequent itemset, and pruning them first bounds the basket size.
    """
    order_categories_df = stage(order_categories_df, "order-categories")
    total_orders = order_categories_df.select("order_id").distinct().count()
    min_count = max(min_orders, -(-total_orders // support_denominator))
    frequent_categories = (
        order_categories_df.groupBy(_CATEGORY_COLUMN)
        .count()
        .filter(col("count") >= min_count)
    )
    baskets = (
        skew_join(
            order_categories_df, frequent_categories, _CATEGORY_COLUMN, "left_semi"
        )
        .groupBy("order_id")
        .agg(collect_list(_CATEGORY_COLUMN).alias("items"))
    )
    baskets = stage(
        baskets.filter(size("items") > 1).select("items"), "category-baskets"
    )

    # FP-growth rounds minSupport up to an integer count; subtracting 0.5 keeps that count exact.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        (col("freq") / max(total_orders, 1)).alias("support"),
    )
