"""Exact product co-occurrence counts that avoid materializing all pairs of a very large order.

An ordinary order has a bounded number of products, so its pairs are enumerated. A product's *home*
order is the largest *bulk* order containing it. The home order is never expanded into pairs, only
probed for candidate pairs from other orders. This is lossless, since a pair that shares two orders
shares at least one non-home order. The cost of a single order is therefore linear in its row count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart.operators.filters import drop_nulls
from starmart.operators.joins import semi_join, skew_join
from starmart.storage.scratch import stage

# An order with more item rows than this is a bulk order. Results do not depend on the value.
BULK_ORDER_ROWS = 200
# Bulk orders are joined in blocks of about this many products to spread the work across tasks.
_PRODUCTS_PER_BLOCK = 500

PAIR_COLUMNS = ["product_a", "product_b"]
_LEADER_COLUMNS = ["leader_a", "leader_b"]


@dataclass(frozen=True)
class BulkOrders:
    """An index of bulk orders and their products.

    members: one row per distinct ``order_id`` and ``product_id``, with the order's ``size``.
    homes: one row per product, with its largest bulk order (``home``) and that order's ``home_size``.
    """

    members: DataFrame
    homes: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> "BulkOrders":
        """Index the item rows of the bulk orders."""
        distinct_items = items.distinct()
        order_sizes = distinct_items.groupBy("order_id").agg(count("*").alias("size"))
        members = stage(
            skew_join(distinct_items, order_sizes, "order_id"), "bulk-members"
        )
        home_orders = members.groupBy("product_id").agg(
            max_by("order_id", struct("size", "order_id")).alias("home"),
            F.max("size").alias("home_size"),
        )
        return cls(members, stage(home_orders, "bulk-homes"))

    def pairs_away_from_home(self) -> DataFrame:
        """Return a row with ``orders`` = 1 per co-occurrence outside ``product_a``'s home order."""
        num_blocks = ceil(col("size") / _PRODUCTS_PER_BLOCK)
        non_home_items = skew_join(self.members, self.homes, "product_id").filter(
            "order_id != home"
        )
        replicated_items = non_home_items.select(
            "order_id",
            explode(sequence(lit(0), num_blocks - 1)).alias("block"),
            col("product_id").alias("product_a"),
        )
        salted_items = self.members.select(
            "order_id",
            pmod(xxhash64("product_id"), num_blocks).alias("block"),
            col("product_id").alias("product_b"),
        )
        pairs = skew_join(replicated_items, salted_items, ["order_id", "block"]).filter(
            "product_a != product_b"
        )
        return pairs.select(*PAIR_COLUMNS, lit(1).alias("orders"))

    def with_at_home(self, pairs: DataFrame) -> DataFrame:
        """Add ``at_home``: 1 if ``product_b`` is in the home order of ``product_a``, otherwise 0."""
        home_orders = self.homes.selectExpr("product_id AS product_a", "home")
        membership = self.members.selectExpr(
            "order_id home", "product_id product_b", "1 at_home"
        )
        pairs_with_home = skew_join(pairs, home_orders, "product_a", "left")
        return skew_join(
            pairs_with_home, membership, ["home", "product_b"], "left"
        ).fillna(0, "at_home")

    def neighbours(self, pairs: DataFrame) -> DataFrame:
        """Return ``neighbours`` counts that sum to each product's degree in bulk orders and ``pairs``.

        Products in the same set of bulk orders form an equivalence class with the same neighbours
        in those orders, so pairs are generated for only one representative of each class.
        """
        product_classes = self._twins()
        representatives = product_classes.filter("product_id = leader")
        representative_orders = BulkOrders(
            semi_join(self.members, representatives, "product_id"), self.homes
        )
        class_pairs = self.with_at_home(
            representative_orders.pairs_away_from_home()
            .select(*PAIR_COLUMNS)
            .distinct()
        )
        non_home_pairs = stage(
            class_pairs.filter("at_home = 0")
            .select(*PAIR_COLUMNS)
            .toDF(*_LEADER_COLUMNS),
            "bulk-partners",
        )

        class_sizes = representatives.selectExpr("leader AS leader_b", "twins")
        non_home_counts = skew_join(non_home_pairs, class_sizes, "leader_b").groupBy(
            col("leader_a").alias("leader")
        )
        non_home_counts = skew_join(
            product_classes,
            non_home_counts.agg(F.sum("twins").alias("neighbours")),
            "leader",
        )

        uncounted_pairs = self.with_at_home(pairs).filter("at_home = 0")
        for product_col, leader_col in zip(PAIR_COLUMNS, _LEADER_COLUMNS):
            uncounted_pairs = skew_join(
                uncounted_pairs,
                product_classes.drop("twins").toDF(product_col, leader_col),
                product_col,
                "left",
            )
        uncounted_pairs = skew_join(
            uncounted_pairs, non_home_pairs, _LEADER_COLUMNS, "left_anti"
        )
        return (
            self.homes.selectExpr("product_id", "home_size - 1 AS neighbours")
            .union(non_home_counts.select("product_id", "neighbours"))
            .union(uncounted_pairs.selectExpr("product_a", "1"))
        )

    def _twins(self) -> DataFrame:
        """Return each product's equivalence class representative (``leader``) and size (``twins``)."""
        # A 128-bit fingerprint of a product's set of orders, regardless of the size of the set.
        digests = (bit_xor(xxhash64(lit(salt), "order_id")) for salt in (1, 2))
        fingerprints = self.members.groupBy("product_id").agg(
            array(*digests).alias("family")
        )
        equivalence_classes = fingerprints.groupBy("family").agg(
            F.min("product_id").alias("leader"), count("*").alias("twins")
        )
        return stage(
            skew_join(fingerprints, equivalence_classes, "family").drop("family"),
            "bulk-twins",
        )


@dataclass(frozen=True)
class Baskets:
    """Order baskets: ordinary orders as sorted ``products`` arrays, plus any bulk orders."""

    ordinary: DataFrame
    bulk: BulkOrders | None

    @classmethod
    def of(cls, items: DataFrame, bulk_order_rows: int = BULK_ORDER_ROWS) -> "Baskets":
        """Build baskets from item rows, deduplicating products within each order."""
        valid_items = drop_nulls(items.select("order_id", "product_id"))
        order_sizes = valid_items.groupBy("order_id").count()
        bulk_ids = stage(
            order_sizes.filter(col("count") > bulk_order_rows), "bulk-orders"
        )
        bulk = None
        if not bulk_ids.isEmpty():
            bulk = BulkOrders.of(
                skew_join(valid_items, bulk_ids, "order_id", "left_semi")
            )
            valid_items = skew_join(valid_items, bulk_ids, "order_id", "left_anti")
        products = sort_array(collect_set("product_id")).alias("products")
        ordinary = valid_items.groupBy("order_id").agg(products).select("products")
        return cls(stage(ordinary, "baskets"), bulk)

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary ``orders`` containing each product pair, with the smaller id first."""
        exploded = self.ordinary.select(
            "products", posexplode("products").alias("at", "product_a")
        )
        remaining_products = F.slice("products", col("at") + 2, size("products"))
        pairs = exploded.select(
            "product_a", explode(remaining_products).alias("product_b")
        )
        return pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("orders"))

    def orders_per_product(self) -> DataFrame:
        """Count the ``orders``, both ordinary and bulk, that contain each product."""
        order_products = self.ordinary.select(explode("products").alias("product_id"))
        if self.bulk:
            order_products = order_products.unionByName(
                self.bulk.members.select("product_id")
            )
        return order_products.groupBy("product_id").agg(count("*").alias("orders"))

    def order_count(self) -> int:
        """Return the total number of ordinary and bulk orders."""
        bulk_order_count = (
            self.bulk.members.select("order_id").distinct().count() if self.bulk else 0
        )
        return self.ordinary.count() + bulk_order_count


def find_copurchase_pairs(baskets: Baskets) -> DataFrame:
    """Return every product pair that occurs in at least two orders, with its lift.

    Lift is the ratio of observed co-occurrences to those expected if purchases were independent.
    """
    pairs = baskets.ordinary_pairs()
    if baskets.bulk:
        non_home_pairs = baskets.bulk.pairs_away_from_home().filter(
            "product_a < product_b"
        )
        pair_counts = (
            pairs.unionByName(non_home_pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("orders").alias("orders"))
        )
        pairs = baskets.bulk.with_at_home(pair_counts).selectExpr(
            *PAIR_COLUMNS, "orders + at_home AS orders"
        )

    pairs = pairs.filter("orders >= 2").withColumnRenamed("orders", "orders_both")
    order_counts = baskets.orders_per_product()
    for product_col, count_col in zip(PAIR_COLUMNS, ["orders_a", "orders_b"]):
        pairs = skew_join(pairs, order_counts.toDF(product_col, count_col), product_col)
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("orders_both") * float(baskets.order_count()) / lift_denominator
    )
