"""Test the I/O budget (shuffle, spill and output bytes) of load steps with auto-broadcast off."""

import json
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from starmart.loads import periods, sales
from starmart.plans import facts, order_model, star
from starmart.reports.sales import warehouse_sales_by
from starmart.sources.exports import ORDER_SOURCES, read_exports
from tests.support import settings, write_shop

ORDER_COUNT = 5_000
SECOND_PERIOD = date(2023, 7, 1)


def synthetic_shop() -> dict[str, list[dict]]:
    """Generate complete orders with two products each. All IDs are synthetic."""

    def make_ids(n: int, *entities: str) -> dict[str, str]:
        return {
            f"{entity}_id": md5(f"{entity}{n}".encode()).hexdigest()
            for entity in entities
        }

    address = {
        "customer_zip_code_prefix": 1,
        "customer_city": "rio",
        "customer_state": "RJ",
    }
    item = {"price": Decimal(5), "freight_value": Decimal(1)}
    payment = {
        "payment_sequential": 1,
        "payment_installments": 1,
        "payment_value": Decimal(12),
    }
    timestamps = [
        {"order_purchase_timestamp": datetime(2023, month, 1)} for month in (1, 12)
    ]
    indices = range(ORDER_COUNT)
    return {
        "customers": [
            make_ids(n, "customer", "customer_unique") | address for n in indices
        ],
        "orders": [
            make_ids(n, "order", "customer") | timestamps[n % 2] for n in indices
        ],
        "order_items": [
            make_ids(n // 2, "order") | make_ids(n % 997, "product") | item
            for n in range(2 * ORDER_COUNT)
        ],
        "payments": [
            make_ids(n, "order") | payment | {"payment_type": "boleto"} for n in indices
        ],
        "products": [
            make_ids(n, "product") | {"product_category_name": "toys"}
            for n in range(997)
        ],
        "reviews": [
            make_ids(n, "order", "review") | {"review_score": 5} for n in indices
        ],
    }


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    return read_exports(
        spark, write_shop(tmp_path_factory.mktemp("traffic"), synthetic_shop())
    )


@pytest.fixture(scope="module")
def built(exports):
    return star.build_tables(exports)


@pytest.fixture
def at_most(spark, tmp_path):
    """Holds a block to so many bytes per order, going by an event log of its own."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    @contextmanager
    def assert_io_budget(bytes_per_order: int):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                yield
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        total_bytes = sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            + metrics["Disk Bytes Spilled"]
            + metrics["Output Metrics"]["Bytes Written"]
            for event in events
            if (metrics := event.get("Task Metrics"))
        )
        assert (
            0 < total_bytes // ORDER_COUNT <= bytes_per_order
        ), f"{total_bytes // ORDER_COUNT} bytes per order"

    return assert_io_budget


def test_build_tables_within_io_budget(at_most, exports):
    with at_most(2_000):
        assert star.build_tables(exports)["fato_payments"].count() == 2 * ORDER_COUNT


def test_period_split_is_not_recomputed_on_repeated_reads(at_most, exports):
    with at_most(650):
        _, later_exports = periods.split_exports_at(exports, SECOND_PERIOD)
        for _ in range(3):
            assert (
                sum(later_exports[source].count() for source in ORDER_SOURCES)
                == 5 * ORDER_COUNT // 2
            )


def test_denormalize_sales_within_io_budget(at_most, built):
    with at_most(650):
        assert len(star.denormalize_sales(built).collect()) == 2 * ORDER_COUNT


def test_build_order_model_within_io_budget(at_most, exports):
    with at_most(1_800):
        assert (
            order_model.build_order_model(exports)["fato_orders"].count()
            == 2 * ORDER_COUNT
        )


def test_build_single_period_sales_within_io_budget(at_most, exports):
    with at_most(700):
        earlier_orders, _ = sales.split_orders_at(exports.orders, SECOND_PERIOD)
        assert (
            facts.build_sale_candidates(exports.replace(orders=earlier_orders))
            .fact()
            .count()
            == ORDER_COUNT
        )


def test_replace_orders_within_io_budget(at_most, spark, exports, tmp_path):
    sales_fact = sales.RevisableSalesFact(spark, str(tmp_path / "sales"))
    with at_most(330):
        sales_fact.replace_orders(exports, exports.reviews.filter("row_pos <= 100"))
    assert sales_fact.tables()["fato_sales"].count() == 200
