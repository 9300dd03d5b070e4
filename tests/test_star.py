"""Test the eight star schema tables on a hand-checkable dataset and with individual data defects."""

import pytest

from starmart.plans.grains import Sales, payments_from_exports, build_star_sales
from starmart.plans.star import build_tables, build_tables_without_ids
from starmart.reports import sales
from starmart.schemas import TABLES
from starmart.sources.exports import read_exports
from tests.shops import TINY_WAREHOUSE, format_rows, tiny_shop
from tests.support import assert_same_rows, make_exports, rows


@pytest.fixture
def shop():
    return tiny_shop()


@pytest.fixture
def tables(spark, shop):
    """Return a function that builds the tables. Call it after modifying ``shop``."""
    return lambda: build_tables_without_ids(make_exports(spark, shop))


def test_all_tables_match_expected_rows_and_schemas(tiny_tables):
    assert {name: format_rows(df) for name, df in tiny_tables.items()} == TINY_WAREHOUSE
    for name, df in tiny_tables.items():
        assert {field.name: field.dataType for field in df.schema} == TABLES[
            name
        ].built_types


def test_reports_count_each_order_once_under_first_customer_state(spark, shop):
    assert format_rows(
        sales.sales_by(build_star_sales(make_exports(spark, shop)), ["customer_state"])
    ) == [
        "MG,1,1,30.00,4.00,0.00,4.0,",
        "SP,2,4,62.00,9.50,71.50,3.0,2.0",
    ]


def test_order_without_items_joins_to_product_with_null_id(shop, tables):
    shop["products"].append({"product_category_name": "misc"})
    star_tables = tables()
    for name in "sales_null", "payments_null":
        assert (
            star_tables[name].filter("order_id = 'o4'").first().product_category_name
            == "misc"
        )


def test_null_first_price_rejects_line_item_but_keeps_its_total(shop, tables):
    shop["order_items"][0]["price"] = None
    rejected_df = tables()["sales_null"].filter("order_id = 'o1'")
    assert format_rows(rejected_df.select("product_id", "price", "price_total")) == [
        "p1,,12.00"
    ]


def test_duplicate_products_fan_out_sales_but_duplicate_orders_do_not(shop, tables):
    shop["products"].append(shop["products"][1])
    shop["orders"].append(shop["orders"][0])
    first_order = (
        tables()["fato_sales"]
        .filter("order_id = 'o1'")
        .select("product_id", "paid_value")
    )
    assert format_rows(first_order) == ["p1,60.00", "p2,60.00", "p2,60.00"]


def test_reports_from_star_tables_match_reports_from_exports(spark, dirty_dir):
    exports = read_exports(spark, dirty_dir)
    star_tables = build_tables(exports)
    group_cols = ["customer_state", "product_category_name", "purchase_hour"]
    assert_same_rows(
        sales.warehouse_sales_by(star_tables, group_cols),
        sales.sales_by(build_star_sales(exports), group_cols),
    )
    assert_same_rows(
        sales.warehouse_sales_by(star_tables, ["payment_type"]),
        sales.sales_by_payment_type(
            Sales.from_exports(exports), payments_from_exports(exports)
        ),
    )
