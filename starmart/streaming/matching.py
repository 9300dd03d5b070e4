"""Interval join between a stream of orders and a stream of their reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)

from starmart.functions.dates import to_calendar_date
from starmart.operators.columns import union_by_name
from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.schemas import INTEGER, LONG, POSITION, TEXT, TIME
from starmart.session import run_concurrently
from starmart.storage.batches import BatchTable, HistoryTable
from starmart.streaming.job import StreamJob

_PURCHASE_TIMESTAMP = "order_purchase_timestamp"
_ANSWER_TIMESTAMP = "review_answer_timestamp"
_TIME_BUCKET_COLUMNS = {"day": INTEGER, "period": INTEGER}
_ORDER_COLUMNS = {
    "order_pos": LONG,
    "order_id": TEXT,
    _PURCHASE_TIMESTAMP: TIME,
    **_TIME_BUCKET_COLUMNS,
}
_REVIEW_COLUMNS = {
    "review_pos": LONG,
    "order_id": TEXT,
    "review_id": TEXT,
    "review_score": INTEGER,
    _ANSWER_TIMESTAMP: TIME,
    **_TIME_BUCKET_COLUMNS,
}
_MATCH_COLUMNS = [
    "order_pos",
    "review_pos",
    "order_id",
    "review_id",
    "review_score",
    _PURCHASE_TIMESTAMP,
    _ANSWER_TIMESTAMP,
]


def union_orders_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union both streams into the input for ``OrderReviewMatch``, dropping incomplete rows."""

    def prepare_stream(
        df: DataFrame, position_col: str, time_col: str, columns: dict
    ) -> DataFrame:
        source_columns = [name for name in columns if name not in _TIME_BUCKET_COLUMNS]
        projected_df = df.withColumnRenamed(POSITION, position_col).select(
            *source_columns
        )
        return drop_nulls(projected_df).withColumn(
            "day", unix_date(to_calendar_date(time_col))
        )

    return prepare_stream(
        orders, "order_pos", _PURCHASE_TIMESTAMP, _ORDER_COLUMNS
    ).unionByName(
        prepare_stream(reviews, "review_pos", _ANSWER_TIMESTAMP, _REVIEW_COLUMNS),
        allowMissingColumns=True,
    )


class OrderReviewMatch(StreamJob):
    """Joins order rows to reviews answered within ``days`` of purchase and appends the matches.

    Either side can arrive first or arbitrarily late, so both are retained indefinitely. They are
    stored in Parquet rather than stream-stream join state, which would send all rows for a hot
    order key to one task. A match is emitted by the micro-batch containing the later of its rows.

    History is partitioned into periods of ``period_days`` days, and each micro-batch reads only the
    partitions that overlap its join windows. ``period_days`` must not change between restarts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 60, period_days: int = 7
    ):
        super().__init__(spark, folder)
        self._days, self._period_days = days, period_days
        self._orders = HistoryTable(spark, f"{folder}/orders", _ORDER_COLUMNS, "period")
        self._reviews = HistoryTable(
            spark, f"{folder}/reviews", _REVIEW_COLUMNS, "period"
        )
        match_columns = {
            name: (_ORDER_COLUMNS | _REVIEW_COLUMNS)[name] for name in _MATCH_COLUMNS
        }
        self._pairs = BatchTable(spark, f"{folder}/pairs", match_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "period", floor(col("day") / self._period_days).cast(INTEGER)
        )
        run_concurrently(
            self.spark,
            partial(
                self._orders.append, batch_df.filter(isnotnull("order_pos")), batch_id
            ),
            partial(
                self._reviews.append, batch_df.filter(isnotnull("review_pos")), batch_id
            ),
        )
        # Read the new rows back so the planner knows their size. Small batches are then broadcast,
        # which avoids shuffling the history.
        orders = self._orders.batch(batch_id)
        reviews = self._reviews.batch(batch_id)
        matches = [self._match(orders, reviews)]
        if batch_id > 0:
            old_orders = self._within_reach(
                self._orders.before(batch_id), reviews, -self._days
            )
            old_reviews = self._within_reach(self._reviews.before(batch_id), orders, 0)
            matches += [
                self._match(old_orders, reviews),
                self._match(orders, old_reviews),
            ]
        self._pairs.append(union_by_name(matches), batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _within_reach(
        self, history: DataFrame, new_df: DataFrame, offset_days: int
    ) -> DataFrame:
        """Prune history to partitions overlapping windows starting at ``day + offset_days``."""
        start_day = col("day") + offset_days
        bounds = (
            floor(day / self._period_days)
            for day in (start_day, start_day + self._days)
        )
        periods = (
            new_df.select("day")
            .distinct()
            .select(explode(sequence(*bounds)))
            .distinct()
        )
        return history.filter(
            col("period").isin([period for period, in periods.collect()])
        )

    def _match(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        window_end = col(_PURCHASE_TIMESTAMP) + make_dt_interval(lit(self._days))
        in_window = col(_ANSWER_TIMESTAMP).between(col(_PURCHASE_TIMESTAMP), window_end)
        return (
            skew_join(orders, reviews, "order_id")
            .filter(in_window)
            .select(*_MATCH_COLUMNS)
        )
