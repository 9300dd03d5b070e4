"""Top-down forecasting of daily orders per state.

Most states have too few orders to estimate their own weekly seasonality or trend. Both are fitted
to the overall daily totals, and the total forecast is allocated by each state's recent share.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, posexplode

from starmart.storage.scratch import stage

_STATE_COLUMN = "customer_state"

# Training uses the full history, with weights that decay exponentially at this half-life.
_HALF_LIFE_DAYS = 90
# Minimum days of history required to fit a trend.
_TREND_DAYS = 56


def _recency_weight(day_offset):
    return 2.0 ** (day_offset / _HALF_LIFE_DAYS)


def forecast_totals(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast daily totals as weekly seasonality times a linear trend, excluding sales spikes."""
    past, future = np.arange(-len(history), 0), np.arange(horizon_days)
    rolling_median = (
        pd.Series(history).rolling(29, center=True, min_periods=1).median().to_numpy()
    )
    is_inlier = history <= 2 * rolling_median + 4 * np.sqrt(rolling_median + 1)
    past, history = past[is_inlier], history[is_inlier]
    weights = _recency_weight(past)
    level = np.average(history, weights=weights)
    if level < 1e-9:
        return np.zeros(horizon_days)

    # Smooth each weekday with 0.1 of an average day, so an unseen weekday gets a factor of 1.
    weekday_totals, weekday_weights = (
        np.bincount(past % 7, values, 7) for values in (weights * history, weights)
    )
    seasonality = (weekday_totals / level + 0.1) / (weekday_weights + 0.1)
    degree = int(len(past) >= _TREND_DAYS)
    trend = np.polyfit(
        past, history / seasonality[past % 7], degree, w=np.sqrt(weights)
    )
    return np.maximum(np.polyval(trend, future), 0) * seasonality[future % 7]


def forecast_daily_orders(
    daily_orders: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual orders over ``horizon_days`` for each state with order history.

    ``daily_orders`` has ``orders`` per state and ``purchase_date``. Only dates before
    ``start_date`` are used for training.
    """
    start = lit(start_date.isoformat()).cast("date")
    daily_orders = stage(
        daily_orders.withColumn("day", datediff("purchase_date", start)), "daily-orders"
    )
    training = daily_orders.where(col("day") < 0)

    # Safe to collect: one row per calendar day, regardless of order volume.
    totals = dict(training.groupBy("day").agg(F.sum("orders")).collect())
    history = np.array(
        [totals.get(day, 0) for day in range(min(totals, default=-1), 0)], float
    )
    total_forecast = lit(forecast_totals(history, horizon_days).tolist())

    total_weight = (
        sum(orders * _recency_weight(day) for day, orders in totals.items()) or 1.0
    )
    state_weight = F.sum(col("orders") * _recency_weight(col("day")))
    shares = training.groupBy(_STATE_COLUMN).agg(
        (state_weight / total_weight).alias("share")
    )
    horizon = shares.select("*", posexplode(total_forecast).alias("day", "shop_orders"))
    return horizon.join(daily_orders, [_STATE_COLUMN, "day"], "left").select(
        _STATE_COLUMN,
        date_add(start, col("day")).alias("purchase_date"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        (col("share") * col("shop_orders")).alias("forecast_orders"),
    )
