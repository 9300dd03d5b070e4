"""Tests for summaries of tables that are too large to materialize."""

import pytest

from starmart.quality import queries
from tests.shops import tiny_shop
from tests.support import rows, write_shop

LARGE_ROW_COUNT = 100_000
LONG_ID = "u" * 34


@pytest.fixture(scope="module")
def keyless_dir(tmp_path_factory) -> str:
    """Write the tiny dataset plus equally many paid orders and customers with null ``customer_id``."""
    shop = tiny_shop()
    shop["orders"] += [{"order_id": f"x{n}"} for n in range(LARGE_ROW_COUNT)]
    shop["payments"] += [
        shop["payments"][3] | {"order_id": f"x{n}"} for n in range(LARGE_ROW_COUNT)
    ]
    shop["customers"] += [
        {"customer_unique_id": f"y{n}" if n else LONG_ID}
        for n in range(LARGE_ROW_COUNT)
    ]
    return write_shop(tmp_path_factory.mktemp("keyless"), shop)


def test_counts_rows_with_null_key_fanout(spark, keyless_dir):
    assert set(rows(queries.table_row_counts(spark, keyless_dir))) >= {
        ("fato_sales", 5, 0),
        ("fato_payments", 6, 0),
        ("sales_null", LARGE_ROW_COUNT**2 + 3, LARGE_ROW_COUNT**2 + 3),
        ("payments_null", LARGE_ROW_COUNT**2 + 2, LARGE_ROW_COUNT**2 + 2),
    }


def test_counts_reject_reasons_with_null_key_fanout(spark, keyless_dir):
    reasons = rows(queries.reject_reasons(spark, keyless_dir))
    null_columns = "customer_id,product_category_name,product_id"
    assert (
        "payments_null",
        null_columns,
        LARGE_ROW_COUNT**2,
        LARGE_ROW_COUNT,
    ) in reasons
    assert ("sales_null", "review_id,review_score", 1, 1) in reasons
