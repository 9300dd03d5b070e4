"""Revenue trends. Windows run on daily or monthly totals, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    lead,
    posexplode,
    sequence,
    unix_date,
    when,
    year,
)

from starmart.functions.amounts import coalesce_amount, safe_divide
from starmart.plans.grains import Sales
from starmart.reports.sales import sales_by


def category_monthly_growth(sales: Sales) -> DataFrame:
    """Compute monthly and year-to-date revenue by category, with growth ratios.

    The month-over-month and year-over-year ratios compare against exactly 1 and 12 months earlier,
    and are null if that month had no revenue.
    """
    category = "product_category_name"
    month = "purchase_month"
    month_window = Window.partitionBy(category).orderBy(
        year(month) * 12 + F.month(month)
    )
    ytd_window = Window.partitionBy(category, year(month)).orderBy(month)

    def compute_growth_ratio(lag_months: int) -> Column:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        return safe_divide("product_revenue", F.sum("product_revenue").over(lag_window))

    return sales_by(sales, [category, month], ["product_revenue"]).withColumns(
        {
            "year_to_date": coalesce_amount(F.sum("product_revenue").over(ytd_window)),
            "month_ratio": compute_growth_ratio(1),
            "year_ratio": compute_growth_ratio(12),
        }
    )


def state_rolling_revenue(
    sales: Sales, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute gap-filled daily revenue and rolling totals from each state's first to last sale."""
    state, day = "customer_state", "purchase_date"
    day_window = Window.partitionBy(state).orderBy(day)
    gap_end_date = coalesce(date_sub(lead(day).over(day_window), 1), day)
    daily_revenue = (
        sales_by(sales, [state, day], ["product_revenue"])
        .withColumn("quiet_until", gap_end_date)
        .select(
            state,
            posexplode(sequence(unix_date(day), unix_date("quiet_until"))),
            "product_revenue",
        )
        .select(
            state,
            date_from_unix_date("col").alias(day),
            coalesce_amount(when(col("pos") == 0, col("product_revenue"))).alias(
                "product_revenue"
            ),
        )
    )
    rolling_totals = {
        f"revenue_{days}d": coalesce_amount(
            F.sum("product_revenue").over(day_window.rowsBetween(1 - days, 0))
        )
        for days in window_sizes
    }
    return daily_revenue.withColumns(rolling_totals)
