"""The order-centric model: an alternative schema with calendar, payment and review dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, month, year

from starmart.functions.dates import to_date_key, to_calendar_date
from starmart.operators.columns import rename_columns
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_first, aggregate_group_totals
from starmart.operators.joins import skew_join
from starmart.operators.packing import pack_ids, unpack_ids
from starmart.operators.skew import find_hot_keys
from starmart.plans.dimensions import dim_products
from starmart.plans.facts import build_sale_candidates
from starmart.schemas import ADDRESS
from starmart.session import run_concurrently
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage

_PURCHASE_TIMESTAMP = "order_purchase_timestamp"


def _calendar_columns():
    return "date", month("date").alias("month"), year("date").alias("year")


def dim_calendar_day(orders: DataFrame) -> DataFrame:
    """Return one row per distinct purchase date, keyed by yyyyMMdd."""
    days = drop_nulls(orders, [_PURCHASE_TIMESTAMP]).select(
        to_calendar_date(_PURCHASE_TIMESTAMP).alias("date")
    )
    return days.distinct().select(
        to_date_key("date").alias("id_calendar"), *_calendar_columns()
    )


def dim_calendar_hour(orders: DataFrame) -> DataFrame:
    """Return one row per distinct purchase date and hour, keyed by yyyyMMddHH."""
    hours = drop_nulls(orders, [_PURCHASE_TIMESTAMP]).select(
        to_calendar_date(_PURCHASE_TIMESTAMP).alias("date"),
        hour(_PURCHASE_TIMESTAMP).alias("time_hour"),
    )
    hour_key = to_date_key("date") * 100 + col("time_hour")
    return hours.distinct().select(
        hour_key.alias("id_calendar"), *_calendar_columns(), "time_hour"
    )


def dim_payments(payments: DataFrame) -> DataFrame:
    """Return the payment total and count per order and payment type."""
    return aggregate_group_totals(
        payments,
        ["order_id", "payment_type"],
        sums={"value_type_payment": "payment_value"},
        counts={"payment_sequential_per_type": "payment_sequential"},
    )


def dim_review(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by id, keeping the first row's score even if it is null."""
    deduped = dedupe_first(drop_nulls(reviews, ["review_id"]), ["review_id"])
    return rename_columns(
        deduped.select("review_id", "review_score"), {"review_id": "id_review"}
    )


def dim_order_times(orders: DataFrame) -> DataFrame:
    """Return the customer id and purchase time from each order's first row, dropping nulls."""
    deduped = dedupe_first(orders, ["order_id"])
    return drop_nulls(deduped.select("order_id", "customer_id", _PURCHASE_TIMESTAMP))


def dim_order_customers(customers: DataFrame) -> DataFrame:
    """Return the order address for each ``customer_id`` and ``customer_unique_id`` pair."""
    keys = ["customer_id", "customer_unique_id"]
    return dedupe_first(drop_nulls(customers, keys), keys).select(*keys, *ADDRESS)


def fato_orders(
    sales: DataFrame, payments: DataFrame, has_order_skew: bool = True
) -> DataFrame:
    """Return the sales fact's totals per order, customer, review and product.

    ``payment_installments`` is the maximum over the order's payments, or null if there are none.
    If ``has_order_skew`` is false, deduplication and the join share one shuffle.
    """
    keys = ["order_id", "customer_id", "review_id", "product_id"]
    measures = ["price_total", "freight_total", "paid_value"]
    installments = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments")
    )
    df = sales.select(*keys, *measures)
    if has_order_skew:
        df = skew_join(df.distinct(), installments, "order_id", "left")
    else:
        df = (
            df.repartition("order_id").distinct().join(installments, "order_id", "left")
        )
    return df.select(*keys, "payment_installments", *measures)


def fato_itens_orders(sales: DataFrame) -> DataFrame:
    """Return the sales fact's unit values per order, product, customer and review.

    ``mean_product_score`` is the mean over all the product's rows in the sales fact. ``sales`` is
    read twice and should be staged.
    """
    columns = ["order_id", "product_id", "customer_id", "review_id"]
    columns += ["price", "freight_value", "itens_per_order"]
    mean_scores = sales.groupBy("product_id").agg(
        avg("review_score").alias("mean_product_score")
    )
    df = skew_join(sales.select(*columns).distinct(), mean_scores, "product_id")
    return rename_columns(df, {"review_id": "id_review"})


def build_order_model(exports: Exports) -> dict[str, DataFrame]:
    """Build the six dimensions and two facts concurrently and return the staged tables."""
    sales = stage(
        pack_ids(build_sale_candidates(exports).unnumbered()["fato_sales"]), "sales"
    )
    exports = exports.packed()
    has_order_skew = any(find_hot_keys((unpack_ids(sales), "order_id")))
    tables = {
        "dim_payments": dim_payments(exports.payments),
        "dim_order_customers": dim_order_customers(exports.customers),
        "dim_review": dim_review(exports.reviews),
        "dim_products": dim_products(exports.products),
        "dim_order_times": dim_order_times(exports.orders),
        "dim_calendar_hour": dim_calendar_hour(exports.orders),
        "fato_orders": fato_orders(sales, exports.payments, has_order_skew),
        "fato_itens_orders": fato_itens_orders(sales),
    }
    jobs = (partial(stage, df, name) for name, df in tables.items())
    return dict(
        zip(tables, map(unpack_ids, run_concurrently(sales.sparkSession, *jobs)))
    )
