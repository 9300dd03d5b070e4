"""Entry points that run the streaming jobs over all available input in a data folder.

Each returns its output table. Pass the ``target`` of an earlier run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.dimensions import dim_products
from starmart.schemas import CSV_FILE_COLUMNS, export_schema, struct_of
from starmart.sources.exports import read_export, table_path
from starmart.storage.scratch import new_output_folder, stage
from starmart.streaming.ingest import CsvIngest
from starmart.streaming.job import stream_parquet
from starmart.streaming.matching import OrderReviewMatch, union_orders_and_reviews
from starmart.streaming.totals import CategoryRevenue, HourlyOrders, PaymentTotals


def _read_export_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, source), export_schema(source))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest incoming customer CSV files into a typed table, exactly once."""
    job = CsvIngest(
        spark, target or new_output_folder(spark, "customer_files"), "customers"
    )
    stream = stream_parquet(
        spark, table_path(data_dir, "csv_files"), struct_of(CSV_FILE_COLUMNS)
    )
    return job.catch_up(stream)


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count orders per purchase hour from a stream with duplicate and late-arriving rows."""
    job = HourlyOrders(spark, target or new_output_folder(spark, "hourly_orders"))
    return job.catch_up(_read_export_stream(spark, data_dir, "orders"))


def stream_payment_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain running totals per order and payment type as payments arrive out of order."""
    job = PaymentTotals(spark, target or new_output_folder(spark, "payment_totals"))
    return job.catch_up(_read_export_stream(spark, data_dir, "payments"))


def stream_category_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain running totals of order items per category, quarantining incomplete items."""
    products = stage(
        dim_products(read_export(spark, data_dir, "products")), "dim_products"
    )
    job = CategoryRevenue(
        spark, target or new_output_folder(spark, "category_revenue"), products
    )
    return job.catch_up(_read_export_stream(spark, data_dir, "order_items"))


def stream_order_review_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join streaming orders to streaming reviews answered within 60 days of the purchase."""
    job = OrderReviewMatch(spark, target or new_output_folder(spark, "order_reviews"))
    streams = (
        _read_export_stream(spark, data_dir, source) for source in ("orders", "reviews")
    )
    return job.catch_up(union_orders_and_reviews(*streams))
