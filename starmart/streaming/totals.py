"""Running totals of orders, payments and category revenue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    min_by,
    struct,
)
from pyspark.sql.types import DataType

from starmart.functions.amounts import money_sum
from starmart.functions.dates import start_of_hour
from starmart.operators.filters import drop_nulls, quarantine_split
from starmart.operators.joins import skew_join
from starmart.schemas import (
    EXPORT_COLUMNS,
    INTEGER,
    LONG,
    MONEY_TOTAL,
    POSITION,
    TEXT,
    TIME,
)
from starmart.session import run_concurrently
from starmart.storage.batches import BatchTable, KeyedTable
from starmart.streaming.job import StreamJob, held


class _RunningTotalsTable:
    """A persistent table of sums per key, updated incrementally by each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: dict[str, DataType],
        sums: dict[str, DataType],
    ):
        self._key = list(key)
        self._sums = sums
        self.table = KeyedTable(spark, path, key | sums, self._key)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add ``increments`` to the running totals, upserting only the affected keys."""
        df = increments.withColumn("changed", lit(True))
        df = df.unionByName(self.table.read().withColumn("changed", lit(False)))
        sum_exprs = (
            F.sum(name).cast(dtype).alias(name) for name, dtype in self._sums.items()
        )
        totals = df.groupBy(*self._key).agg(
            bool_or("changed").alias("changed"), *sum_exprs
        )
        self.table.upsert(totals.filter("changed"), batch_id)


class HourlyOrders(StreamJob):
    """Counts purchases per hour in local time, deduplicating re-exported orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = _RunningTotalsTable(
            spark, f"{folder}/hours", {"window_start": TIME}, {"orders": LONG}
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate purchases, emitting each only in the micro-batch where it first appears.

        Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
        """
        dedupe_key = ["order_id", "order_purchase_timestamp"]
        df = drop_nulls(stream.select(*dedupe_key)).withColumn(
            "batch_time", current_timestamp()
        )
        seen_orders = df.groupBy(*dedupe_key).agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        new_orders = seen_orders.filter(col("first_seen") == col("last_seen"))
        return new_orders.select(
            start_of_hour("order_purchase_timestamp").alias("window_start")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(
            batch_df.groupBy("window_start").agg(count("*").alias("orders"))
        ) as increments:
            self._counts.add(increments, batch_id)

    def result(self) -> DataFrame:
        window_end = col("window_start") + make_dt_interval(hours=lit(1))
        counts = self._counts.table.read()
        return counts.select("window_start", window_end.alias("window_end"), "orders")


class PaymentTotals(StreamJob):
    """Maintains totals per order and payment type, quarantining payments where either is null."""

    _KEY = ["order_id", "payment_type"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = {
            "order_id": TEXT,
            "payment_type": TEXT,
            "value_type_payment": MONEY_TOTAL,
            "payment_sequential_per_type": INTEGER,
            "payment_installments": INTEGER,
        }
        self._totals = KeyedTable(spark, f"{folder}/totals", columns, self._KEY)
        quarantine_columns = {POSITION: LONG, **EXPORT_COLUMNS["payments"]}
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the updated totals with null-key payments, which bypass the state store."""
        valid_df, null_key_df = quarantine_split(stream, self._KEY)
        totals = valid_df.groupBy(*self._KEY).agg(
            money_sum("payment_value").alias("value_type_payment"),
            count("payment_sequential")
            .cast(INTEGER)
            .alias("payment_sequential_per_type"),
            min_by("payment_installments", POSITION).alias("payment_installments"),
        )
        quarantine_df = null_key_df.select(
            struct(*self.quarantine.columns).alias("keyless")
        )
        return totals.unionByName(quarantine_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        null_key_df = batch_df.filter(isnotnull("keyless")).select("keyless.*")
        with held(batch_df):
            run_concurrently(
                self.spark,
                partial(
                    self._totals.upsert, batch_df.filter(isnull("keyless")), batch_id
                ),
                partial(self.quarantine.append, null_key_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self._totals.read()


class CategoryRevenue(StreamJob):
    """Maintains units sold, revenue and shipping cost per category in the ``products`` dimension.

    Items missing an order id, a price, a freight value or a known product are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._products = products
        sums = {
            "units": LONG,
            "product_revenue": MONEY_TOTAL,
            "shipping_cost": MONEY_TOTAL,
        }
        self._totals = _RunningTotalsTable(
            spark, f"{folder}/categories", {"product_category_name": TEXT}, sums
        )
        quarantine_columns = {POSITION: LONG, **EXPORT_COLUMNS["order_items"]}
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals, joining to products in a batch plan so Spark can split skewed keys."""
        required_columns = [
            "order_id",
            "price",
            "freight_value",
            "product_category_name",
        ]
        valid_df, rejected_df = quarantine_split(
            skew_join(batch_df, self._products, "product_id", "left"), required_columns
        )
        increments = valid_df.select(
            "product_category_name",
            lit(1).alias("units"),
            col("price").alias("product_revenue"),
            col("freight_value").alias("shipping_cost"),
        )
        run_concurrently(
            self.spark,
            partial(self._totals.add, increments, batch_id),
            partial(self.quarantine.append, rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._totals.table.read()
