"""Check queries on the six-order dataset against hand-computed results, independent of any SQL."""

import pytest

from starmart.catalog import all_queries
from tests.shops import format_rows, tiny_shop
from tests.support import write_shop

# Query name -> (expected row count, all expected rows or a representative subset).
EXPECTED = {
    "order_product_counts": (6, ["o1,p1,2", "o1,p2,1", "o5,p3,1"]),
    "order_totals": (5, ["o1,52.00,8.00,60.00", "o3,30.00,4.00,34.00"]),
    "dim_calendar_day": (
        6,
        ["20180105,2018-01-05,1,2018", "20180204,2018-02-04,2,2018"],
    ),
    "dim_calendar_hour": (
        6,
        ["2018012023,2018-01-20,1,2018,23", "2018020108,2018-02-01,2,2018,8"],
    ),
    "dim_payments": (
        6,
        ["o1,voucher,15.00,2", "o1,credit_card,45.00,1", "o4,credit_card,20.00,1"],
    ),
    "dim_review": (5, ["r1,5", "r2,1", "r3,3", "r4,4", "r5,2"]),
    "dim_order_times": (6, ["o2,c2,2018-01-20 23:00:00"]),
    "dim_order_customers": (
        6,
        ["c1,u1,1046,sao paulo,SP", "c2,u1,20000,rio de janeiro,RJ"],
    ),
    "fato_orders": (
        5,
        ["o1,c1,r1,p1,3,22.00,3.00,60.00", "o3,c3,r4,p2,,30.00,4.00,0.00"],
    ),
    "fato_itens_orders": (
        5,
        ["o1,p1,c1,r1,10.00,1.00,2,3.0", "o3,p2,c3,r4,30.00,4.00,1,4.5"],
    ),
    "sales_cube": (
        18,
        [
            ",,,3,5,92.00,13.50,71.50",
            ",toys,,2,2,60.00,9.00,60.00",
            "SP,,,2,4,62.00,9.50,71.50",
            "SP,books,2018-01-01,2,3,32.00,4.50,71.50",
        ],
    ),
    "customer_rfm": (2, ["u1,12,2,62.00,1,3,3", "u2,0,1,30.00,3,1,1"]),
    "customer_cohort_retention": (2, ["2018-01-01,0,1,1,1.0", "2018-02-01,0,1,1,1.0"]),
    "category_monthly_growth": (
        3,
        ["books,2018-01-01,32.00,32.00,,", "toys,2018-02-01,30.00,60.00,1.0,"],
    ),
    "state_rolling_revenue": (
        17,
        [
            "SP,2018-01-11,0.00,52.00,52.00",
            "SP,2018-01-12,0.00,0.00,52.00",
            "SP,2018-01-20,10.00,10.00,62.00",
        ],
    ),
    "top_products_per_category": (
        2,
        ["books,1,p1,3,32.00,1.0", "toys,1,p2,2,60.00,1.0"],
    ),
    "product_revenue_concentration": (
        2,
        [f"p2,60.00,1,60.00,{60 / 92}", "p1,32.00,2,92.00,1.0"],
    ),
    "source_column_profile": (
        41,
        ["shop_orders,order_status,6,1,4,11", "shop_products,product_weight_g,3,1,2,"],
    ),
    "source_orphans": (
        3,
        [
            "shop_orders,shop_order_items,o4,1",
            "shop_orders,shop_payments,o3,1",
            "shop_orders,shop_reviews,o6,1",
        ],
    ),
    "payment_reconciliation": (
        2,
        ["o3,34.00,0.00,-34.00,unpaid", "o4,0.00,20.00,20.00,no_items"],
    ),
    "revenue_reconciliation": (2, ["in_fact,5,92.00,13.50", "rejected,2,17.00,3.00"]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, name):
    expected_count, expected_rows = EXPECTED[name]
    actual_rows = format_rows(all_queries()[name](spark, tiny_dir))
    assert len(actual_rows) == expected_count
    assert set(actual_rows) >= set(expected_rows)


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark, tmp_path):
    shop = tiny_shop()
    shop["orders"] += [
        shop["orders"][1],
        shop["orders"][1] | {"order_status": "delivered"},
    ]
    shop["payments"].append(shop["payments"][0])
    duplicates_df = all_queries()["source_repeated_keys"](
        spark, write_shop(tmp_path, shop)
    )
    assert format_rows(duplicates_df) == [
        "shop_orders,o2,2,3,2",
        "shop_payments,o1|3,1,2,1",
    ]


def test_spelling_variants_match_composed_and_decomposed_unicode(spark, tmp_path):
    cities = ["peña", "peña", "pen\u0303a", "crème", "crème", "CRE\u0300ME ", "creme"]
    shop = {"customers": [{"customer_city": city} for city in cities]}
    variants_df = all_queries()["source_spelling_variants"](
        spark, write_shop(tmp_path, shop)
    )
    assert dict(variants_df.select("variant", "usual_spelling").collect()) == {
        "pen\u0303a": "peña",
        "CRE\u0300ME ": "crème",
        "creme": "crème",
    }
