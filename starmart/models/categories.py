"""Predict product categories with Gaussian naive Bayes on log-transformed measurements.

Most products without a category also have missing measurements. Spark ML would require imputing
them; this implementation omits a missing measurement from the product's score instead.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
)

from starmart.models.features import clipped_log1p
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_first
from starmart.operators.joins import size_aware_join
from starmart.schemas import MEASUREMENTS, TEXT
from starmart.storage.scratch import stage

_CATEGORY_COLUMN = "product_category_name"

# Pseudo-count that shrinks each category's mean and variance towards the global values.
_PRIOR_PRODUCTS = 0.25
_MIN_VARIANCE = 1e-3
# Score categories in blocks so that model row size does not grow with the number of categories.
_CATEGORIES_PER_BLOCK = 500
_BYTES_PER_CATEGORY = 200


def _compute_class_statistics(training: DataFrame) -> DataFrame:
    agg_exprs = [
        expr.alias(f"{stat}_{name}")
        for name in MEASUREMENTS
        for stat, expr in (
            ("n", count(name)),
            ("sum", F.sum(name)),
            ("squares", F.sum(col(name) ** 2)),
        )
    ]
    return (
        training.groupBy(_CATEGORY_COLUMN)
        .agg(count("*").alias("products"), *agg_exprs)
        .fillna(0)
    )


def _build_class_model(global_stats: Row) -> Column:
    """Build a struct of a category's name, log prior, and per-measurement means and variances."""
    means, variances = [], []
    for name in MEASUREMENTS:
        count_col, sum_col, sum_sq_col = (
            f"{stat}_{name}" for stat in ("n", "sum", "squares")
        )
        smoothed_count = col(count_col) + _PRIOR_PRODUCTS
        prior_weight = _PRIOR_PRODUCTS / max(global_stats[count_col], 1)
        mean = (col(sum_col) + prior_weight * global_stats[sum_col]) / smoothed_count
        means.append(mean)
        mean_square = (
            col(sum_sq_col) + prior_weight * global_stats[sum_sq_col]
        ) / smoothed_count
        variances.append(mean_square - mean**2 + _MIN_VARIANCE)
    return struct(
        _CATEGORY_COLUMN,
        log("products").alias("log_prior"),
        array(*means).alias("mean"),
        array(*variances).alias("variance"),
    )


def _score_category(model: Column) -> Column:
    score = model["log_prior"]
    for i, name in enumerate(MEASUREMENTS):
        variance = model["variance"][i]
        neg2_log_likelihood = (
            log(variance) + (col(name) - model["mean"][i]) ** 2 / variance
        )
        score -= coalesce(neg2_log_likelihood / 2, lit(0.0))
    return struct(score.alias("score"), model[_CATEGORY_COLUMN].alias(_CATEGORY_COLUMN))


def predict_categories(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict the most likely category for each product that has none or matches ``is_holdout``.

    Holdout products are excluded from training and keep their ``actual_category`` for evaluation.
    """
    catalogue = dedupe_first(drop_nulls(products, ["product_id"]), ["product_id"])
    catalogue = catalogue.withColumns(
        {name: clipped_log1p(name) for name in MEASUREMENTS}
    )
    is_target = is_holdout | isnull(_CATEGORY_COLUMN)
    targets = catalogue.filter(is_target).withColumnRenamed(
        _CATEGORY_COLUMN, "actual_category"
    )

    class_stats = stage(
        _compute_class_statistics(catalogue.filter(~is_target)), "category-statistics"
    )
    global_stats = class_stats.agg(
        count("*").alias("categories"),
        F.sum(octet_length(_CATEGORY_COLUMN) + _BYTES_PER_CATEGORY).alias("bytes"),
        *(
            F.sum(name).alias(name)
            for name in class_stats.columns
            if name != _CATEGORY_COLUMN
        ),
    ).first()
    if not global_stats.categories:
        null_prediction = lit(None).cast(TEXT).alias("predicted_category")
        return targets.select("product_id", "actual_category", null_prediction)

    last_block = global_stats.categories // _CATEGORIES_PER_BLOCK
    block = pmod(F.hash(_CATEGORY_COLUMN), last_block + 1).alias("block")
    models = class_stats.groupBy(block).agg(
        collect_list(_build_class_model(global_stats)).alias("models")
    )
    replicated_targets = targets.withColumn(
        "block", explode(sequence(lit(0), lit(last_block)))
    )
    best = F.max(array_max(transform("models", _score_category)))
    return (
        size_aware_join(replicated_targets, models, "block", global_stats.bytes)
        .groupBy("product_id", "actual_category")
        .agg(best[_CATEGORY_COLUMN].alias("predicted_category"))
    )
