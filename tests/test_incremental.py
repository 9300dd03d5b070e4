"""Check that incremental loads are idempotent and preserve unaffected rows."""

from datetime import date

import pytest

from starmart.loads.customers import CustomerDimension
from starmart.loads.orders import OrderStateTable
from starmart.loads.sales import (
    IncrementalSalesFact,
    RevisableSalesFact,
    split_orders_at,
)
from starmart.plans.facts import build_sale_candidates
from starmart.schemas import TABLES
from starmart.sources.exports import read_exports
from starmart.storage.batches import BatchTable
from tests.shops import format_rows, tiny_shop
from tests.support import make_export_df, make_exports, rows


def test_customer_merge_preserves_existing_address_and_is_idempotent(spark, tmp_path):
    customers = tiny_shop()["customers"]
    batches = {1: customers[:1], 2: customers[1:3]}
    for batch_no in 1, 2, 2, 1:
        dimension = CustomerDimension(spark, str(tmp_path))
        dimension.merge(make_export_df(spark, "customers", batches[batch_no]), batch_no)
    assert format_rows(dimension.read()) == [
        "u1,1046,sao paulo,SP,1",
        "u2,30000,belo horizonte,MG,2",
    ]


def test_order_upsert_keeps_entire_latest_row_and_is_idempotent(spark, tmp_path):
    def make_batch(*values):
        columns = ("row_pos", "order_id", "order_status")
        return make_export_df(
            spark, "orders", [dict(zip(columns, row)) for row in values]
        )

    first_df = make_batch(
        (1, "a", "shipped"), (2, "b", None), (3, "c", "shipped"), (4, None, "lost")
    )
    second_df = make_batch(
        (5, "a", None), (6, "b", None), (7, "d", "created"), (0, "c", "created")
    )
    for batch_df in first_df, second_df, first_df, second_df:
        state_table = OrderStateTable(spark, str(tmp_path))
        state_table.upsert(batch_df)
    assert format_rows(
        state_table.read().select("order_id", "row_pos", "order_status", "outcome")
    ) == [
        "a,5,,updated",
        "b,6,,unchanged",
        "c,3,shipped,unchanged",
        "d,7,created,inserted",
    ]


def test_append_continues_surrogate_keys_without_rewriting_files(spark, tmp_path):
    exports = make_exports(spark, tiny_shop())
    january_df, february_df = split_orders_at(exports.orders, date(2018, 2, 1))
    fact = IncrementalSalesFact(spark, str(tmp_path))
    fact.append(exports.replace(orders=february_df), 1)
    initial_files = set(fact.read().inputFiles())
    for _ in range(2):
        fact.append(exports.replace(orders=january_df), 2)

    assert initial_files < set(fact.read().inputFiles())
    stored_df = fact.read().select("sales_id", "load_no", "order_id")
    assert format_rows(stored_df) == ["1,1,o3", "2,2,o1", "3,2,o1", "4,2,o2", "5,2,o2"]


def test_revisions_match_full_rebuild_after_crash_recovery(
    spark, dirty_dir, tmp_path, monkeypatch
):
    exports = read_exports(spark, dirty_dir)
    fact = RevisableSalesFact(spark, str(tmp_path))
    fact.create(exports.replace(reviews=exports.reviews.filter("row_pos < 0")))
    initial_tables = fact.tables()

    original_append = BatchTable.append

    def fail_on_replaced_orders(table, df, batch):
        if table.path.endswith("replaced_orders"):
            raise InterruptedError
        original_append(table, df, batch)

    late_reviews_df = exports.reviews.filter("row_pos >= 0")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", fail_on_replaced_orders)
        fact.replace_orders(exports, late_reviews_df)
    assert rows(fact.tables()["fato_sales"]) == rows(initial_tables["fato_sales"])

    fact.replace_orders(exports, late_reviews_df)
    fact.replace_orders(exports, late_reviews_df.filter("review_score = 5"))
    revised_order_ids = {row.order_id for row in late_reviews_df.collect()}
    for name, expected_df in build_sale_candidates(exports).unnumbered().items():
        actual_rows = fact.tables()[name].collect()
        assert rows(row[1:] for row in actual_rows) == rows(expected_df)
        assert len({row[TABLES[name].surrogate_id] for row in actual_rows}) == len(
            actual_rows
        )
        unaffected_rows = [
            row
            for row in initial_tables[name].collect()
            if row.order_id not in revised_order_ids
        ]
        assert unaffected_rows and set(unaffected_rows) <= set(actual_rows)
