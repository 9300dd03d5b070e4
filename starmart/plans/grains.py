"""Sales and payment facts, decomposed into the grains at which their measures are additive.

Fact rows repeat the order's amount paid for every product and the product's totals for every
review, so summing a fact table directly double-counts. Reports therefore read the narrow tables in
``Sales``. These can be derived from a stored warehouse, or directly from the exports without the
join fan-out of building the facts; both give the same results.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, isnotnull, min_by, when

from starmart.functions.amounts import coalesce_amount
from starmart.functions.dates import to_calendar_date, start_of_month
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_first
from starmart.operators.joins import semi_join, skew_join
from starmart.operators.packing import unpack_ids
from starmart.operators.skew import Probe, find_hot_keys, fits_one_partition
from starmart.plans.dimensions import get_earliest_purchase_times
from starmart.plans.facts import aggregate_order_lines, aggregate_payments_by_type
from starmart.plans.star import build_dimension_tables
from starmart.schemas import INTEGER, LOW_SCORE, POSITION
from starmart.sources.exports import Exports

_CUSTOMER_KEYS = ["customer_id", "customer_unique_id"]
_LINE_COLUMNS = [
    "order_id",
    "product_id",
    "itens_per_order",
    "price_total",
    "freight_total",
]
_PAYMENT_COLUMNS = [
    "order_id",
    "payment_type",
    "value_type_payment",
    "payment_installments",
]
_REVIEW_COLUMNS = ["order_id", "review_id", "review_score"]


@dataclass(frozen=True)
class Sales:
    """The sales fact split by grain. A sale is an order joined to one customer and one order line.

    The tables may contain unmatched rows, which inner joins drop.

    orders: one row per order, with ``customer_id``, ``paid_value``, and the sum and count of
        both its review scores and its installment counts.
    persons: mapping of ``customer_id`` to ``customer_unique_id``; may contain duplicates.
    lines: one row per order and product, with its unit count and totals.
    even_keys: the join keys known not to be skewed.
    """

    orders: DataFrame
    persons: DataFrame
    lines: DataFrame
    even_keys: frozenset[str] = frozenset()

    def join(
        self, left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Use a plain join to reuse adjacent shuffles, or a skew join if the key may be skewed."""
        if join_key in self.even_keys:
            return left.join(right, join_key, how)
        return skew_join(left, right, join_key, how)

    @classmethod
    def from_exports(cls, exports: Exports) -> "Sales":
        """Derive the per-grain tables from the exports without building the sales fact."""
        sales = _build_sales_before_product_filter(exports)
        valid_product_ids = (
            get_categorised_products(exports).select("product_id").distinct()
        )
        return replace(
            sales,
            lines=sales.join(sales.lines, valid_product_ids, "product_id", "left_semi"),
        )

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Sales":
        """Derive the per-grain tables from built or stored warehouse tables."""
        fact = tables["fato_sales"].withColumn(
            "review_score", col("review_score").cast(INTEGER)
        )
        payments = tables["fato_payments"]
        probes = [
            (unpack_ids(fact), key)
            for key in (*_CUSTOMER_KEYS, "order_id", "product_id")
        ]
        probes.append((unpack_ids(payments), "order_id"))
        unskewed_keys = _exclude_skewed_keys(probes)
        fact_by_order = fact
        if "order_id" in unskewed_keys:
            # Repartition so deduplication, aggregation and the join share one shuffle per input.
            fact_by_order = fact.repartition("order_id")
            payments = payments.repartition("order_id")
        payments = payments_from_tables({"fato_payments": payments})
        installments = payments.groupBy("order_id").agg(*_installment_aggregates())
        orders = aggregate_review_scores(fact_by_order, "customer_id", "paid_value")
        return cls(
            orders.join(installments, "order_id", "left"),
            fact.select(*_CUSTOMER_KEYS).distinct(),
            fact.select(*_LINE_COLUMNS).distinct(),
            unskewed_keys,
        )

    def with_dimensions(self, tables: Mapping[str, DataFrame]) -> "Sales":
        """Join the three dimensions, keeping only sales that match all of them.

        Adds state and purchase time to ``persons``, and product category to ``lines``.
        """
        timestamp_column = "order_purchase_timestamp"
        calendar_columns = {
            "purchase_date": to_calendar_date(timestamp_column),
            "purchase_month": start_of_month(timestamp_column),
            "purchase_hour": hour(timestamp_column),
        }
        customers = self.join(
            self.persons, tables["dim_customers"], "customer_unique_id"
        )
        customers = self.join(
            customers, get_earliest_purchase_times(tables["dim_orders"]), "customer_id"
        )
        lines = self.join(self.lines, tables["dim_products"], "product_id")
        return replace(
            self, persons=customers.withColumns(calendar_columns), lines=lines
        )

    def with_order_addresses(self, order_customers: DataFrame) -> "Sales":
        """Join each order's delivery address rather than the customer's first address."""
        return replace(
            self, persons=skew_join(self.persons, order_customers, _CUSTOMER_KEYS)
        )


def _installment_aggregates() -> list[Column]:
    """Return installment aggregates. They assume one input row per order and payment type."""
    return [
        F.sum("payment_installments").alias("payment_installments"),
        count("payment_installments").alias("payment_types"),
    ]


def _find_unskewed_keys(exports: Exports) -> frozenset[str]:
    """Return the join keys that are not skewed in any export. Small exports are not probed."""
    probe_columns = {
        "orders": [["customer_id"]],
        "customers": [["customer_id"], ["customer_unique_id"]],
        "order_items": [["order_id", "product_id"], ["product_id", "order_id"]],
        "payments": [["order_id", "payment_type"]],
    }
    large_sources = [
        source for source in probe_columns if not fits_one_partition(exports[source])
    ]
    probes = [
        (exports[source], *columns)
        for source in large_sources
        for columns in probe_columns[source]
    ]
    return _exclude_skewed_keys(probes)


def _exclude_skewed_keys(probes: list[Probe]) -> frozenset[str]:
    hot_keys = find_hot_keys(*probes) if probes else []
    skewed_columns = {probe[1] for probe, values in zip(probes, hot_keys) if values}
    return frozenset({*_CUSTOMER_KEYS, "order_id", "product_id"} - skewed_columns)


def _build_sales_before_product_filter(exports: Exports) -> Sales:
    """Build the per-grain sales tables without checking lines against the products export."""
    first_installments = min_by("payment_installments", POSITION)
    payment_totals = (
        exports.payments.groupBy("order_id", "payment_type")
        .agg(
            F.sum("payment_value").alias("paid_value"),
            when(isnotnull("payment_type"), first_installments).alias(
                "payment_installments"
            ),
        )
        .groupBy("order_id")
        .agg(F.sum("paid_value").alias("paid_value"), *_installment_aggregates())
    )
    orders = (
        dedupe_first(
            exports.orders.select(POSITION, "order_id", "customer_id"), ["order_id"]
        )
        .drop(POSITION)
        .join(aggregate_review_scores(exports.reviews), "order_id")
        .join(payment_totals, "order_id", "left")
        .withColumn("paid_value", coalesce_amount("paid_value"))
    )
    required_columns = ["order_id", "product_id", "price", "freight_value"]
    lines = drop_nulls(
        aggregate_order_lines(exports.order_items), required_columns
    ).select(*_LINE_COLUMNS)
    return Sales(
        orders, get_identified_customers(exports), lines, _find_unskewed_keys(exports)
    )


def build_star_sales(exports: Exports) -> Sales:
    """Build the sales that match all three dimensions, enriched with dimension attributes."""
    return _build_sales_before_product_filter(exports).with_dimensions(
        build_dimension_tables(exports)
    )


def aggregate_review_scores(reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate distinct, complete reviews by order: ``reviews``, ``score_sum``, ``low_scores``."""
    distinct_reviews = (
        drop_nulls(reviews, _REVIEW_COLUMNS)
        .select(*_REVIEW_COLUMNS, *extra_keys)
        .distinct()
    )
    return distinct_reviews.groupBy("order_id", *extra_keys).agg(
        count("*").alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        count_if(col("review_score") <= LOW_SCORE).alias("low_scores"),
    )


def get_identified_customers(exports: Exports) -> DataFrame:
    """Return the ``customer_id`` and ``customer_unique_id`` pairs where neither is null."""
    return drop_nulls(exports.customers.select(*_CUSTOMER_KEYS))


def get_categorised_products(exports: Exports) -> DataFrame:
    """Return product rows with a non-null category, as the fact tables require."""
    return drop_nulls(exports.products, ["product_category_name"])


def payments_from_exports(exports: Exports) -> DataFrame:
    """Derive the payment fact from the exports, with one row per order and payment type."""
    with_customer = semi_join(
        exports.orders, get_identified_customers(exports), "customer_id"
    )
    with_product = semi_join(
        exports.order_items, get_categorised_products(exports), "product_id"
    )
    matched_order_ids = [
        df.select("order_id").distinct() for df in (with_customer, with_product)
    ]
    valid_order_ids = matched_order_ids[0].join(matched_order_ids[1], "order_id")
    payments = drop_nulls(
        aggregate_payments_by_type(exports.payments).select(*_PAYMENT_COLUMNS)
    )
    return skew_join(payments, valid_order_ids, "order_id")


def payments_from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate a built or stored payment fact to one row per order and payment type."""
    payments = tables["fato_payments"].select(*_PAYMENT_COLUMNS).distinct()
    return payments.withColumn(
        "payment_installments", col("payment_installments").cast(INTEGER)
    )
