"""Entry points that run the load jobs on a data folder and return the loaded data or a report.

They write to a new folder under ``spark.checkpoint.dir``. To maintain your own warehouse, call
the jobs in the sibling modules, or use the command line.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.loads import periods, sales
from starmart.loads.customers import CustomerDimension, build_address_history
from starmart.loads.orders import OrderStateTable
from starmart.operators.columns import create_literal_df, union_by_name
from starmart.operators.groups import count_rows_per_table
from starmart.operators.joins import semi_join
from starmart.plans.star import build_tables, prune_unused_columns
from starmart.reports.sales import warehouse_sales_by
from starmart.schemas import (
    BOOLEAN,
    DIMENSIONS,
    FATO_PAYMENTS,
    INTEGER,
    LONG,
    ORDER_MODEL,
    POSITION,
    TABLES,
    TEXT,
)
from starmart.sources.exports import read_csv_file_table, read_export, read_exports
from starmart.storage.scratch import new_output_folder

# The first day of the second period in the incremental loads.
SECOND_PERIOD_START = date(2023, 10, 1)


def _split_export_in_half(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an export at the midpoint of its minimum and maximum positions."""
    min_pos, max_pos = export.agg(F.min(POSITION), F.max(POSITION)).first()
    in_first_half = col(POSITION) <= ((min_pos or 0) + (max_pos or 0)) // 2
    return export.filter(in_first_half), export.filter(~in_first_half)


def dim_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from half the export, then merge the other half into it."""
    dimension = CustomerDimension(spark, new_output_folder(spark, "dim_customers"))
    batches = _split_export_in_half(read_export(spark, data_dir, "customers"))
    for delivery_no, batch in enumerate(batches, start=1):
        dimension.merge(batch, delivery_no)
    return dimension.read()


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order states from half the export, then upsert the other half."""
    states = OrderStateTable(spark, new_output_folder(spark, "order_states"))
    for batch in _split_export_in_half(read_export(spark, data_dir, "orders")):
        states.upsert(batch)
    return states.read()


def fato_sales_incremental_append(
    spark: SparkSession, data_dir: str, second_period_start: date = SECOND_PERIOD_START
) -> DataFrame:
    """Load one period's sales, then append the next, continuing the surrogate id sequence."""
    exports = read_exports(spark, data_dir)
    fact = sales.IncrementalSalesFact(spark, new_output_folder(spark, "fato_sales"))
    for load_no, orders in enumerate(
        sales.split_orders_at(exports.orders, second_period_start), start=1
    ):
        fact.append(exports.replace(orders=orders), load_no)
    return fact.read()


def late_review_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales, reprocess orders with late reviews, and count their rows before and after."""
    exports = read_exports(spark, data_dir)
    on_time_reviews, late_reviews = sales.split_late_reviews(exports.reviews)
    fact = sales.RevisableSalesFact(spark, new_output_folder(spark, "revisable_sales"))
    fact.create(exports.replace(reviews=on_time_reviews))
    before = fact.tables()
    fact.replace_orders(prune_unused_columns(exports), late_reviews)
    after = fact.tables()
    rows_to_count = {
        "fact_rows_before": before["fato_sales"],
        "reject_rows_before": before["sales_null"],
        "fact_rows_after": after["fato_sales"],
        "reject_rows_after": after["sales_null"],
    }
    return sales.count_rows_per_order(
        semi_join(late_reviews, exports.orders, "order_id"), rows_to_count
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's address history as SCD Type 2 versions with validity periods."""
    exports = read_exports(spark, data_dir)
    return build_address_history(exports.customers, exports.orders)
