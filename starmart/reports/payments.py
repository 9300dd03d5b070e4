"""Payment type and installment reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from starmart.functions.amounts import money_sum, safe_divide
from starmart.operators.joins import skew_join
from starmart.operators.ordering import add_running_totals
from starmart.storage.scratch import stage


def installment_mix(payments: DataFrame) -> DataFrame:
    """Compute order count, total paid and exact median by payment type and installment count.

    ``payments`` must have one row per order and payment type. The built-in median collects a
    group's values in a single task. To avoid that, this counts each distinct amount, computes
    cumulative counts in one distributed sort, and averages each group's one or two middle amounts.
    """
    group_cols = ["payment_type", "payment_installments"]
    amount_col = "value_type_payment"
    amount_counts = stage(payments.groupBy(*group_cols, amount_col).count(), "amounts")
    cumulative = add_running_totals(
        amount_counts, [*group_cols, amount_col], {"end": "count"}
    )
    cumulative = cumulative.withColumn("start", col("end") - col("count"))
    midpoints = cumulative.groupBy(*group_cols).agg(
        (F.min("start") + F.max("end")).alias("twice_middle")
    )
    contains_midpoint = col("twice_middle").between(2 * col("start"), 2 * col("end"))
    summary = (
        skew_join(cumulative, midpoints, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("orders"),
            money_sum(col(amount_col) * col("count")).alias("paid_value"),
            avg(when(contains_midpoint, col(amount_col)))
            .cast("double")
            .alias("median_value"),
        )
    )
    # Window partitions are small: after aggregation, each has one row per installment count.
    orders_per_type = F.sum("orders").over(Window.partitionBy("payment_type"))
    return summary.withColumn("order_share", safe_divide("orders", orders_per_type))
