"""Sales and payment fact tables and their reject tables.

Customer and category lookups are joined early, while rows are narrow and ids are packed. All
inputs are then co-partitioned by order, so the joins and aggregations share one shuffle.

If a join key is skewed, items and payments are instead aggregated to their grain before any join.
No two consecutive joins share a key, so each join can handle its hot keys separately.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from starmart.functions.amounts import coalesce_amount
from starmart.functions.nulls import any_null
from starmart.operators.groups import (
    collapse_groups,
    dedupe_first,
    distinct_rows,
    aggregate_group_totals,
)
from starmart.operators.joins import (
    repartition_by_key,
    partition_key_name,
    left_join,
    fill_from_null_key_rows,
)
from starmart.operators.ordering import add_dense_id, split_with_dense_ids
from starmart.operators.packing import NATURAL_IDS, unpack_ids
from starmart.operators.skew import HotKeys, find_hot_join_keys
from starmart.schemas import (
    FATO_PAYMENTS,
    FATO_SALES,
    PAYMENTS_NULL,
    POSITION,
    SALES_NULL,
    Table,
)
from starmart.sources.exports import Exports

_ORDER_GROUP_KEY = partition_key_name("order_id")
_CATEGORY_COLUMNS = ("product_pos", "product_category_name")


@dataclass(frozen=True)
class FactCandidates:
    """Candidate rows for a fact table. Rows with missing values go to its reject table.

    ``order`` lists the position columns to sort by when assigning surrogate ids to both tables.
    Natural ids may be packed in ``rows``; they are unpacked to strings in the output tables.
    """

    rows: DataFrame
    order: tuple[str, ...]
    fact_table: Table
    reject_table: Table

    def fact(self) -> DataFrame:
        """Return the fact table, with surrogate ids starting at 1."""
        return self._numbered(self.rows.filter(~self._incomplete()), self.fact_table)

    def rejects(self) -> DataFrame:
        """Return the reject table, with surrogate ids starting at 1."""
        return self._numbered(self.rows.filter(self._incomplete()), self.reject_table)

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables keyed by name, running the joins and the sort only once."""
        splits = split_with_dense_ids(
            self.rows, self._incomplete(), "_id", self.order, self.order
        )
        return {
            table.name: df.withColumnRenamed("_id", table.surrogate_id).select(
                *table.columns
            )
            for table, df in zip(
                (self.fact_table, self.reject_table), map(unpack_ids, splits)
            )
        }

    def unnumbered(self) -> dict[str, DataFrame]:
        """Return both tables keyed by name, omitting surrogate ids to avoid the sort."""
        splits = (
            self.rows.filter(self._incomplete() == is_rejected)
            for is_rejected in (False, True)
        )
        return {
            table.name: unpack_ids(df).select(*table.data_columns)
            for table, df in zip((self.fact_table, self.reject_table), splits)
        }

    def _incomplete(self) -> Column:
        return any_null(self.reject_table.data_columns)

    def _numbered(self, df: DataFrame, table: Table) -> DataFrame:
        projected = df.select(*table.data_columns, *self.order)
        with_ids = add_dense_id(
            projected, table.surrogate_id, self.order, drop=self.order
        )
        return unpack_ids(with_ids).select(*table.columns)


def aggregate_order_lines(items: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate items by order and product: first price and freight, totals and unit count."""
    return collapse_groups(
        items,
        ["order_id", "product_id"],
        firsts=["price", "freight_value"],
        sums={"price_total": "price", "freight_total": "freight_value"},
        counts={"itens_per_order": "product_id"},
        per=extra_keys,
    )


def aggregate_payments_by_type(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate payments by order and type: total, count and the first payment's installments."""
    return collapse_groups(
        payments,
        ["order_id", "payment_type"],
        firsts=["payment_installments"],
        sums={"value_type_payment": "payment_value"},
        counts={"payment_sequential_per_type": "payment_sequential"},
        per=extra_keys,
    )


def _part(df: DataFrame, position_alias: str, *columns: str) -> DataFrame:
    """Select ``columns`` from a join input, plus its position column as ``position_alias``."""
    return df.select(col(POSITION).alias(position_alias), *columns)


def _get_first_order_rows(exports: Exports) -> DataFrame:
    orders = _part(exports.orders, "order_pos", "order_id", "customer_id")
    return dedupe_first(orders, ["order_id"], "order_pos")


def _with_amount_paid(
    orders: DataFrame, payments: DataFrame, join_key: str
) -> DataFrame:
    payment_totals = aggregate_group_totals(
        payments, [join_key], sums={"paid_value": "payment_value"}
    )
    amount = when(isnotnull("order_id"), coalesce_amount("paid_value"))
    return orders.join(payment_totals, join_key, "left").withColumn(
        "paid_value", amount
    )


def orders_with_amount_paid(exports: Exports) -> DataFrame:
    """Return each order's first row with its payment total, or 0 if the order is unpaid."""
    return _with_amount_paid(
        _get_first_order_rows(exports), exports.payments, "order_id"
    )


def _pack_and_find_hot_keys(
    exports: Exports, *probes: tuple[str, ...]
) -> tuple[Exports, list[HotKeys]]:
    """Return the packed exports and each probe's hot keys. Skewed columns remain strings."""
    hot_keys = find_hot_join_keys(
        *((exports[source], *columns) for source, *columns in probes)
    )
    skewed_columns = {probe[1] for probe, keys in zip(probes, hot_keys) if keys}
    return exports.packed(NATURAL_IDS - skewed_columns), hot_keys


def build_sale_candidates(exports: Exports) -> FactCandidates:
    """Build sales candidates at the grain of order, product and review row, for all order statuses.

    Joins use the raw exports rather than the dimensions, so duplicate review, product or customer
    rows fan out the sale. Unmatched rows contain nulls and are rejected.
    """
    exports, hot_keys = _pack_and_find_hot_keys(
        exports,
        ("reviews", "order_id"),
        ("customers", "customer_id"),
        ("order_items", "order_id", "product_id"),
        ("products", "product_id"),
        ("order_items", "order_id"),
        ("payments", "order_id"),
    )
    review_hot_keys, customer_hot_keys, item_hot_keys, product_hot_keys, *_ = hot_keys
    reviews = _part(
        exports.reviews, "review_pos", "order_id", "review_id", "review_score"
    )
    customers = _part(
        exports.customers, "customer_pos", "customer_id", "customer_unique_id"
    )
    categories = _part(
        exports.products, "product_pos", "product_id", "product_category_name"
    )

    if any(hot_keys):
        lines = aggregate_order_lines(exports.order_items).withColumnRenamed(
            POSITION, "item_pos"
        )
        df = orders_with_amount_paid(exports)
        df = left_join(df, reviews, "order_id", review_hot_keys)
        df = left_join(df, customers, "customer_id", customer_hot_keys)
        df = left_join(df, lines, "order_id", item_hot_keys)
        df = left_join(df, categories, "product_id", product_hot_keys)
    else:
        order_customers = left_join(
            _get_first_order_rows(exports), customers, "customer_id", customer_hot_keys
        )
        items = left_join(
            exports.order_items, categories, "product_id", product_hot_keys
        )
        lines = aggregate_order_lines(
            repartition_by_key(items, "order_id"), _ORDER_GROUP_KEY, *_CATEGORY_COLUMNS
        )
        payments = repartition_by_key(exports.payments, "order_id")
        df = _with_amount_paid(
            repartition_by_key(order_customers, "order_id"), payments, _ORDER_GROUP_KEY
        )
        df = left_join(df, repartition_by_key(reviews, "order_id"), "order_id")
        df = left_join(df, lines.withColumnRenamed(POSITION, "item_pos"), "order_id")
        df = fill_from_null_key_rows(
            df, isnull("item_pos"), categories, "product_id"
        ).drop(_ORDER_GROUP_KEY)
    sort_columns = (
        "order_pos",
        "item_pos",
        "review_pos",
        "product_pos",
        "customer_pos",
    )
    return FactCandidates(df, sort_columns, FATO_SALES, SALES_NULL)


def build_payment_candidates(exports: Exports) -> FactCandidates:
    """Build payment candidates at the grain of order, payment type and product.

    Order, customer and item rows are deduplicated; duplicate product rows fan out the payment.
    """
    exports, hot_keys = _pack_and_find_hot_keys(
        exports,
        ("orders", "order_id", "customer_id"),
        ("customers", "customer_id", "customer_unique_id"),
        ("order_items", "order_id", "product_id"),
        ("products", "product_id"),
        ("order_items", "order_id"),
        ("payments", "order_id"),
        ("orders", "order_id"),
        ("customers", "customer_id"),
    )
    order_hot_keys, customer_hot_keys, item_hot_keys, product_hot_keys, *_ = hot_keys
    orders = _part(exports.orders, "order_pos", "order_id", "customer_id")
    customers = _part(
        exports.customers, "customer_pos", "customer_id", "customer_unique_id"
    )
    distinct_customers = distinct_rows(customers, "customer_pos")
    items = _part(exports.order_items, "item_pos", "order_id", "product_id")
    categories = _part(
        exports.products, "product_pos", "product_id", "product_category_name"
    )

    if any(hot_keys):
        df = aggregate_payments_by_type(exports.payments)
        df = left_join(
            df, distinct_rows(orders, "order_pos"), "order_id", order_hot_keys
        )
        df = left_join(df, distinct_customers, "customer_id", customer_hot_keys)
        df = left_join(df, distinct_rows(items, "item_pos"), "order_id", item_hot_keys)
        df = left_join(df, categories, "product_id", product_hot_keys)
    else:
        order_customers = repartition_by_key(
            left_join(orders, customers, "customer_id", customer_hot_keys), "order_id"
        )
        order_customers = distinct_rows(
            distinct_rows(order_customers, "customer_pos"), "order_pos"
        )
        items = left_join(items, categories, "product_id", product_hot_keys)
        df = aggregate_payments_by_type(
            repartition_by_key(exports.payments, "order_id"), _ORDER_GROUP_KEY
        )
        df = left_join(df, order_customers, "order_id")
        df = left_join(
            df,
            distinct_rows(repartition_by_key(items, "order_id"), "item_pos"),
            "order_id",
        )
        df = fill_from_null_key_rows(
            df, isnull("order_pos"), distinct_customers, "customer_id"
        )
        df = fill_from_null_key_rows(
            df, isnull("item_pos"), categories, "product_id"
        ).drop(_ORDER_GROUP_KEY)
    df = df.withColumnRenamed(POSITION, "payment_pos")
    sort_columns = (
        "payment_pos",
        "order_pos",
        "customer_pos",
        "item_pos",
        "product_pos",
    )
    return FactCandidates(df, sort_columns, FATO_PAYMENTS, PAYMENTS_NULL)
