"""Product revenue ranking and concentration reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from starmart.functions.amounts import safe_divide
from starmart.operators.ordering import add_running_totals
from starmart.plans.grains import Sales
from starmart.reports.sales import sales_by
from starmart.schemas import MONEY_TOTAL
from starmart.storage.scratch import stage

_CATEGORY = "product_category_name"


def top_products_per_category(sales: Sales, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per category, with their share of its revenue.

    Spark pushes the ``row_number`` limit down into each task before the shuffle, so only a few rows
    per task are shuffled, even for the largest category.
    """
    products = sales_by(sales, [_CATEGORY, "product_id"], ["units", "product_revenue"])
    products = stage(products, "product-revenue")
    rank_window = Window.partitionBy(_CATEGORY).orderBy(
        desc("product_revenue"), "product_id"
    )
    ranked = products.withColumn("revenue_rank", row_number().over(rank_window))
    totals = products.groupBy(_CATEGORY).agg(
        F.sum("product_revenue").alias("category_revenue")
    )
    share = safe_divide("product_revenue", "category_revenue").alias("revenue_share")
    return (
        ranked.filter(col("revenue_rank") <= top_n)
        .join(totals, _CATEGORY)
        .select(
            _CATEGORY, "revenue_rank", "product_id", "units", "product_revenue", share
        )
    )


def revenue_concentration(sales: Sales) -> DataFrame:
    """Rank all products by revenue and add cumulative revenue and cumulative share."""
    products = stage(
        sales_by(sales, ["product_id"], ["product_revenue"]), "product-revenue"
    )
    ranked = add_running_totals(
        products,
        [desc("product_revenue"), "product_id"],
        {"revenue_rank": lit(1), "cumulative_revenue": "product_revenue"},
    )
    total_revenue = products.agg(F.sum("product_revenue")).scalar()
    return ranked.withColumns(
        {
            "cumulative_revenue": col("cumulative_revenue").cast(MONEY_TOTAL),
            "cumulative_share": safe_divide("cumulative_revenue", total_revenue),
        }
    )
