"""Recommend products from a customer's category affinity and within-category popularity.

A product's score is proportional to P(category | customer) * P(product | category). Within a
category this is the same popularity ranking for everyone, so candidates come from the top of a few
rankings, keyed by ``shelf``: one per category the customer has bought from, plus a global one.
Taking the top k + n of each, where n is the customer's purchase count in that ranking, gives the
exact top k unpurchased products without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from starmart.operators.joins import skew_join
from starmart.operators.ordering import row_number_by_key
from starmart.plans.grains import Sales
from starmart.reports.sales import orders_by
from starmart.storage.scratch import stage

_PERSON_KEY = "customer_unique_id"
_CATEGORY_COLUMN = "product_category_name"

# Pseudo-count that shrinks each customer's category affinity towards the global distribution.
PRIOR_PURCHASES = 6.0
# Generate candidate ranks in pages of this size to spread high-volume customers across tasks.
_PAGE_SIZE = 10_000


def get_purchases_before(sales: Sales, cutoff: date) -> DataFrame:
    """Return the distinct (customer, product, category) purchases made before ``cutoff``."""
    purchases = orders_by(
        sales, [_PERSON_KEY, "product_id", _CATEGORY_COLUMN, "purchase_date"]
    )
    before_cutoff = purchases.filter(
        col("purchase_date") < lit(cutoff.isoformat()).cast("date")
    )
    return before_cutoff.select(_PERSON_KEY, "product_id", _CATEGORY_COLUMN).distinct()


def _explode_candidate_ranks(purchase_counts: DataFrame, top_k: int) -> DataFrame:
    """Explode each row into one row per rank (``place``), from 1 to ``bought + top_k``."""
    max_rank = col("bought") + top_k
    pages = purchase_counts.withColumn(
        "top", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE)))
    )
    ranks = sequence("top", least(col("top") + _PAGE_SIZE - 1, max_rank))
    return pages.repartition(_PERSON_KEY, "top").withColumn("place", explode(ranks))


def recommend(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products per customer in ``purchases``."""
    purchases = stage(purchases, "purchases")
    total_purchases = max(purchases.count(), 1)
    # A null ``shelf`` identifies the global ranking across all categories.
    exploded = purchases.withColumn(
        "shelf", explode(array(_CATEGORY_COLUMN, lit(None)))
    )

    popularity = exploded.groupBy("shelf", "product_id").agg(count("*").alias("buyers"))
    rankings = row_number_by_key(
        popularity, "shelf", "place", [desc("buyers"), "product_id"]
    )
    purchase_counts = exploded.groupBy(_PERSON_KEY, "shelf").agg(
        count("*").alias("bought")
    )
    ranking_stats = purchase_counts.groupBy("shelf").agg(
        F.sum("bought").alias("shelf_purchases"),
        (F.max("bought") + top_k).alias("deepest"),
    )
    rankings = skew_join(rankings, ranking_stats, "shelf", match_nulls=True)
    rankings = rankings.filter(col("place") <= col("deepest"))

    affinity = when(isnull("shelf"), 0).otherwise(
        col("bought") / col("shelf_purchases")
    )
    score = col("buyers") * (affinity + PRIOR_PURCHASES / total_purchases)
    candidate_ranks = _explode_candidate_ranks(purchase_counts, top_k)
    candidates = skew_join(
        candidate_ranks, rankings, ["shelf", "place"], match_nulls=True
    )
    scored_candidates = candidates.select(
        _PERSON_KEY, "product_id", score.alias("score")
    )

    # Purchased products are unioned in with a null score, which marks them for exclusion.
    purchased = purchases.select(_PERSON_KEY, "product_id")
    # Spark applies the rank limit within each task before the shuffle, so a high-volume customer's
    # rows are never all sent to one task.
    rank_window = Window.partitionBy(_PERSON_KEY).orderBy(desc("score"), "product_id")
    return (
        scored_candidates.unionByName(purchased, allowMissingColumns=True)
        .groupBy(_PERSON_KEY, "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
        .select(
            _PERSON_KEY,
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_k)
    )
