"""Mining jobs over the typed exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.mining import category_sets
from starmart.mining.baskets import Baskets, find_copurchase_pairs
from starmart.mining.centrality import compute_copurchase_rank
from starmart.mining.identity import resolve_identities
from starmart.mining.themes import find_complaint_themes
from starmart.plans.dimensions import dim_products
from starmart.sources.exports import read_export, read_exports


def _load_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = read_exports(spark, data_dir)
    return category_sets.order_categories(
        exports.order_items, dim_products(exports.products)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with association strength."""
    return find_copurchase_pairs(
        Baskets.of(read_export(spark, data_dir, "order_items"))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return compute_copurchase_rank(
        Baskets.of(read_export(spark, data_dir, "order_items"))
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, of any size, among the categories bought in the same order."""
    return category_sets.frequent_category_sets(_load_order_categories(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group persons who are transitively linked by shared customer records and reviews."""
    return resolve_identities(read_exports(spark, data_dir))


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in low-score reviews and their complaint rates by category."""
    reviews = read_export(spark, data_dir, "reviews")
    return find_complaint_themes(reviews, _load_order_categories(spark, data_dir))
