"""Test that streaming results match batch results despite out-of-order data and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.facts import build_sale_candidates
from starmart.sources.exports import table_path
from starmart.storage.batches import BatchTable
from starmart.streaming import queries
from starmart.streaming.job import stream_parquet
from starmart.streaming.matching import OrderReviewMatch, union_orders_and_reviews
from starmart.streaming.totals import PaymentTotals
from tests.shops import dirty_shop
from tests.support import (
    EXPORT_SCHEMAS,
    make_arrow_table,
    assert_matches_reference,
    make_export_df,
    get_final_plan,
    rows,
    sql,
)

# Maps each job to its streaming sources and the SQL for its expected quarantined rows.
JOBS = {
    "stream_hourly_orders": (["orders"], None),
    "stream_order_review_match": (["orders", "reviews"], None),
    "stream_payment_totals": (
        ["payments"],
        "FROM shop_payments WHERE order_id IS NULL OR payment_type IS NULL",
    ),
    "stream_category_revenue": (
        ["order_items"],
        """FROM shop_order_items i WHERE order_id IS NULL OR price + freight_value IS NULL OR (
            SELECT first(product_category_name ORDER BY row_pos) FROM shop_products p
            WHERE p.product_id = i.product_id) IS NULL""",
    ),
}


def run_with_injected_failure(
    spark, name: str, sources: list[str], tmp_path: Path, monkeypatch
):
    """Stream the dirty dataset in three shuffled chunks, failing the second run after a write."""
    shop = dirty_shop()
    target = str(tmp_path / "target")
    pq.write_table(
        make_arrow_table("products", shop["products"]),
        table_path(str(tmp_path), "products"),
    )
    for source in sources:
        random.Random(3).shuffle(shop[source])
        Path(table_path(str(tmp_path), source)).mkdir()

    def write_chunk_and_run(chunk: int):
        for source in sources:
            path = f"{table_path(str(tmp_path), source)}/{chunk}.parquet"
            pq.write_table(make_arrow_table(source, shop[source][chunk::3]), path)
        return getattr(queries, name)(spark, str(tmp_path), target)

    original_append = BatchTable.append

    def append_then_fail(table, df, batch):
        original_append(table, df, batch)
        raise InterruptedError

    write_chunk_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", append_then_fail)
        write_chunk_and_run(1)
    return write_chunk_and_run(2)


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_processed_exactly_once(spark, dirty_dir, tmp_path, monkeypatch, name):
    sources, quarantine_sql = JOBS[name]
    result = run_with_injected_failure(spark, name, sources, tmp_path, monkeypatch)
    assert_matches_reference(result, name, dirty_dir)
    if quarantine_sql:
        expected = sql(dirty_dir, quarantine_sql)
        quarantine_df = spark.read.parquet(str(tmp_path / "target" / "quarantine"))
        assert rows(quarantine_df.select(expected.column_names)) == rows(expected)


@pytest.mark.parametrize("arrival", [("orders", "reviews"), ("reviews", "orders")])
def test_review_window_bounds_are_inclusive_in_either_arrival_order(
    spark, tmp_path, arrival
):
    purchased_at = datetime(2023, 2, 1, 23, 59, 59)
    second = timedelta(seconds=1)
    answer_times = [
        purchased_at - second,
        purchased_at,
        purchased_at + timedelta(60),
        purchased_at + timedelta(60) + second,
    ]
    review = {"review_id": "r", "order_id": "o", "review_score": 3}
    shop = {
        "orders": [{"order_id": "o", "order_purchase_timestamp": purchased_at}],
        "reviews": [
            review | {"review_answer_timestamp": time} for time in answer_times
        ],
    }
    source_dirs = {
        source: Path(table_path(str(tmp_path), source)) for source in arrival
    }
    for source_dir in source_dirs.values():
        source_dir.mkdir()
    for source, source_dir in source_dirs.items():
        pq.write_table(
            make_arrow_table(source, shop[source]), source_dir / "rows.parquet"
        )
        matched_df = queries.stream_order_review_match(
            spark, str(tmp_path), str(tmp_path / "target")
        )
    assert rows(matched_df.select("review_pos")) == [(2,), (3,)]


def test_late_review_scans_only_history_partitions_in_its_window(spark, tmp_path):
    days = [datetime(2022, 1, 1) + timedelta(100 * n) for n in range(7)]
    orders = [
        {"order_id": f"o{n}", "order_purchase_timestamp": day}
        for n, day in enumerate(days)
    ]
    review = {"review_id": "r", "review_score": 3}
    reviews = [
        review | {"order_id": f"o{n}", "review_answer_timestamp": days[n]}
        for n in (0, 6)
    ]

    def make_batch(new_orders: list[dict], new_reviews: list[dict]):
        source_dfs = make_export_df(spark, "orders", new_orders), make_export_df(
            spark, "reviews", new_reviews
        )
        return union_orders_and_reviews(*source_dfs)

    job = OrderReviewMatch(spark, str(tmp_path), period_days=1)
    job.store(make_batch(orders, []), 0)
    # Corrupt the files for the intermediate days so the batch fails unless they are pruned.
    _, *intermediate_files, _ = sorted(tmp_path.glob("orders/**/*.parquet"))
    assert len(intermediate_files) == 5
    for file in intermediate_files:
        file.write_bytes(b"not parquet")
    job.store(make_batch([], reviews), 1)
    assert rows(job.result().select("order_id")) == [("o0",), ("o6",)]


def test_payments_with_null_keys_are_excluded_from_state_store(spark, tmp_path):
    payments = [{"order_id": "o", "payment_type": "voucher"}, *[{"order_id": "o"}] * 5]
    pq.write_table(
        make_arrow_table("payments", payments), tmp_path / "payments.parquet"
    )
    job = PaymentTotals(spark, str(tmp_path / "target"))
    stream = stream_parquet(
        spark, str(tmp_path / "payments.parquet"), EXPORT_SCHEMAS["payments"]
    )
    query = job.start(stream)
    query.awaitTermination()
    assert (
        sum(batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress)
        == 1
    )
    assert job.quarantine.read().count() == 5


def test_files_are_ingested_exactly_once(spark, dirty_dir, tmp_path, monkeypatch):
    result = run_with_injected_failure(
        spark, "stream_csv_ingest", ["csv_files"], tmp_path, monkeypatch
    )
    assert rows(result) == rows(queries.stream_csv_ingest(spark, dirty_dir))
    assert result.count() == len(dirty_shop()["customers"])


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, dirty_dir, tmp_path
):
    original_conf = spark.conf.getAll
    queries.stream_payment_totals(spark, dirty_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.getAll == original_conf


def test_category_lookup_uses_adaptive_query_execution(spark, dirty_dir, monkeypatch):
    original_append = BatchTable.append
    aqe_flags = set()

    def spy_append(table, df, batch):
        aqe_flags.add(get_final_plan(df).startswith("AdaptiveSparkPlan"))
        original_append(table, df, batch)

    monkeypatch.setattr(BatchTable, "append", spy_append)
    queries.stream_category_revenue(spark, dirty_dir)
    assert aqe_flags == {True}
