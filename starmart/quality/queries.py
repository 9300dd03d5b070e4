"""Data quality reports for the typed exports in a data directory and the tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.groups import count_rows_per_table
from starmart.plans.counting import summarize_null_patterns, summarize_oversized_rows
from starmart.plans.star import build_tables, build_tables_without_ids
from starmart.quality import profiles, reconciliation
from starmart.schemas import EXPORT_COLUMNS
from starmart.sources.exports import read_exports, table_name


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every export and warehouse table as a sanity check on a run."""
    exports = read_exports(spark, data_dir)
    sources = {table_name(source): exports[source] for source in EXPORT_COLUMNS}
    return count_rows_per_table(sources | summarize_null_patterns(exports))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and maximum length of every export column."""
    return profiles.profile_columns(read_exports(spark, data_dir))


def source_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys, distinguishing exact duplicates from conflicting versions."""
    return profiles.find_duplicate_keys(read_exports(spark, data_dir))


def source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan order, customer and product ids, and orders without items, payments or reviews."""
    return profiles.find_orphan_keys(read_exports(spark, data_dir))


def source_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variant and canonical spellings of city, state, status, payment type and category."""
    return profiles.find_spelling_variants(read_exports(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected sales and payments by the missing values that caused the rejection."""
    return reconciliation.summarize_reject_reasons(
        summarize_null_patterns(read_exports(spark, data_dir))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose payment total differs from their item prices plus freight."""
    exports = read_exports(spark, data_dir)
    return reconciliation.find_payment_mismatches(exports.order_items, exports.payments)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down item revenue into amounts loaded to the sales fact, rejected or unaccounted for."""
    return reconciliation.reconcile_revenue(read_exports(spark, data_dir))


def resent_row_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose totals include duplicate item or payment rows, with the excess amounts."""
    exports = read_exports(spark, data_dir)
    return reconciliation.summarize_duplicate_amounts(
        exports.order_items, exports.payments
    )
