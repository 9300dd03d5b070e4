"""Estimate a unit's shipping cost from its size and destination using linear regression."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from starmart.functions.dates import start_of_day
from starmart.models.features import clipped_log1p, with_feature_vector
from starmart.operators.groups import dedupe_first
from starmart.operators.joins import skew_join
from starmart.schemas import POSITION
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage

_CATEGORY_COLUMN = "product_category_name"
_STATE_COLUMN = "customer_state"

# Pseudo-count that shrinks each state's mean freight towards the global mean.
_PRIOR_UNITS = 10


def _impute_product_sizes(products: DataFrame) -> DataFrame:
    """Return each product's ``kilos`` and ``litres``, imputing nulls with the category mean."""
    sizes = dedupe_first(products, ["product_id"]).selectExpr(
        "product_id",
        _CATEGORY_COLUMN,
        "product_weight_g / 1000 AS kilos",
        "product_length_cm / 1000 * product_height_cm * product_width_cm AS litres",
    )
    category_means = sizes.groupBy(_CATEGORY_COLUMN).agg(
        avg("kilos").alias("usual_kilos"), avg("litres").alias("usual_litres")
    )
    return skew_join(sizes, category_means, _CATEGORY_COLUMN, match_nulls=True).select(
        "product_id",
        coalesce("kilos", "usual_kilos").alias("kilos"),
        coalesce("litres", "usual_litres").alias("litres"),
    )


def _build_unit_dataset(exports: Exports, cutoff: date) -> DataFrame:
    """Return each sold unit with its size, destination and a training-set flag (``trains``)."""
    orders = dedupe_first(exports.orders, ["order_id"]).select(
        "order_id", "customer_id"
    )
    customers = dedupe_first(exports.customers, ["customer_id"]).select(
        "customer_id", _STATE_COLUMN
    )
    destinations = skew_join(orders, customers, "customer_id")
    units = skew_join(exports.order_items, destinations, "order_id", "left")
    units = skew_join(
        units, _impute_product_sizes(exports.products), "product_id", "left"
    )
    is_training = isnotnull("freight_value") & (
        col("shipping_limit_date") < start_of_day(cutoff)
    )
    output_cols = [POSITION, "freight_value", "price", "kilos", "litres", _STATE_COLUMN]
    return units.select(*output_cols, coalesce(is_training, lit(False)).alias("trains"))


def _build_features() -> dict[str, Column]:
    tariff = coalesce("tariff", lit(1.0))
    return {
        "tariff": tariff,
        "kilos": col("kilos"),
        "tariff_kilos": tariff * col("kilos"),
        "tariff_log_kilos": tariff * clipped_log1p("kilos"),
        "tariff_log_litres": tariff * clipped_log1p("litres"),
        "log_price": clipped_log1p("price"),
        "size_unknown": isnull("kilos").cast("double"),
    }


def estimate_freight(exports: Exports, cutoff: date) -> DataFrame:
    """Train on units with known freight due to ship before ``cutoff``, and predict the rest.

    The destination state is target-encoded as ``tariff``, its mean freight relative to the global
    mean, which also scales the cost per kilo. Model size is thus independent of the state count.
    """
    units = stage(_build_unit_dataset(exports, cutoff), "unit-features")
    agg_exprs = F.sum("freight_value").cast("double").alias("cost"), count("*").alias(
        "units"
    )
    state_totals = stage(
        units.filter("trains").groupBy(_STATE_COLUMN).agg(*agg_exprs), "state-freight"
    )
    global_mean = state_totals.agg(F.sum("cost") / F.sum("units")).first()[0]
    if not global_mean:
        constant_prediction = lit(global_mean).cast("double").alias("predicted_freight")
        return units.filter("NOT trains").select(
            POSITION, "freight_value", constant_prediction
        )

    tariff = (col("cost") / global_mean + _PRIOR_UNITS) / (col("units") + _PRIOR_UNITS)
    dataset = skew_join(
        units,
        state_totals.select(_STATE_COLUMN, tariff.alias("tariff")),
        _STATE_COLUMN,
        "left",
    )
    features = _build_features()
    dataset = with_feature_vector(dataset.withColumns(features), list(features))
    model = LinearRegression(labelCol="freight_value", regParam=1e-4).fit(
        dataset.filter("trains")
    )
    prediction = greatest("prediction", lit(0.0)).alias("predicted_freight")
    return model.transform(dataset.filter("NOT trains")).select(
        POSITION, "freight_value", prediction
    )
