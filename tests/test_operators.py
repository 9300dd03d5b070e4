"""Test edge cases of the generic DataFrame operators."""

import random
import re
from datetime import datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from starmart.functions.dates import start_of_hour
from starmart.operators import columns, constraints, filters, groups, joins, ordering
from starmart.operators.components import connected_components
from starmart.plans.queries import payment_hex_ids
from starmart.schemas import DIM_CUSTOMERS
from tests.support import make_export_df, read_shop, rows, settings, table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def sample(spark):
    values = [
        (5, "a", 1),
        (2, "a", None),
        (9, "a", 1),
        (3, None, 4),
        (4, None, 6),
        (7, "b", None),
    ]
    return table(spark, "row_pos long, key string, value int", *values)


def positions(df) -> list[int]:
    return sorted(row.row_pos for row in df.collect())


def test_dropping_or_renaming_unknown_column_raises(sample):
    assert columns.drop_columns(sample, ["key"]).columns == ["row_pos", "value"]
    swapped_df = columns.rename_columns(sample, {"key": "value", "value": "key"})
    assert swapped_df.columns == ["row_pos", "value", "key"]
    with pytest.raises(KeyError, match="keys"):
        columns.drop_columns(sample, ["keys"])
    with pytest.raises(KeyError, match="keys"):
        columns.rename_columns(sample, {"keys": "k"})


def test_scalar_column_operators(sample):
    truncated_df = columns.truncate_string(
        columns.fill_null(sample, "key", "😀ão!"), "key", 3
    )
    summed_df = columns.sum_columns(truncated_df, "row_pos", "value", "both")
    assert rows(summed_df.filter("row_pos < 4")) == [
        (2, "a", None, None),
        (3, "😀ão", 4, 7),
    ]


def test_hex_ids_are_well_formed_unique_and_deterministic(spark, dirty_dir):
    keyed_df = payment_hex_ids(spark, dirty_dir)
    ids = [row.payments_id for row in keyed_df.collect()]
    assert all(re.fullmatch("[0-9a-f]{32}", value) for value in ids)
    assert len(set(ids)) == len(ids)
    assert rows(keyed_df) == rows(payment_hex_ids(spark, dirty_dir))
    source_rows = [row.values() for row in read_shop(dirty_dir, "payments")]
    assert rows(keyed_df.drop("payments_id")) == rows(source_rows)


def test_splits_are_disjoint_and_complete(sample):
    assert list(map(positions, filters.quarantine_split(sample))) == [
        [5, 9],
        [2, 3, 4, 7],
    ]
    assert list(map(positions, filters.split_on_null(sample, "key"))) == [
        [2, 5, 7, 9],
        [3, 4],
    ]
    splits = filters.split_by_value(sample, "key", ["b", "absent"])
    assert {value: positions(df) for value, df in splits.items()} == {
        "b": [7],
        "absent": [],
    }


def test_exclude_values_keeps_nulls_and_filter_by_null_returns_no_rows(sample):
    assert positions(filters.exclude_values(sample, "key", ["a"])) == [3, 4, 7]
    assert positions(filters.filter_by_value(sample, "key", None)) == []


def test_dedupe_keeps_entire_row_including_nulls(sample):
    first_df = groups.dedupe_first(sample, ["key"])
    last_df = groups.dedupe_last(sample, ["key"])
    assert rows(first_df) == [(None, 3, 4), ("a", 2, None), ("b", 7, None)]
    assert rows(last_df) == [(None, 4, 6), ("a", 9, 1), ("b", 7, None)]
    assert positions(groups.distinct_rows(sample)) == [2, 3, 4, 5, 7]


def test_totals_are_zero_for_all_null_values_and_null_for_null_keys(sample):
    totals = {"sums": {"total": "value"}, "counts": {"values": "value"}}
    assert rows(groups.aggregate_group_totals(sample, ["key"], **totals)) == [
        ("a", 2, 2),
        ("b", 0, 0),
    ]
    assert rows(groups.collapse_groups(sample, ["key"], ["value"], **totals)) == [
        (None, 3, 4, None, None),
        ("a", 2, None, 2, 2),
        ("b", 7, None, 0, 0),
    ]
    with_totals_df = groups.with_group_totals(sample, ["key"], **totals).select(
        "row_pos", "total"
    )
    assert rows(with_totals_df) == [
        (2, 2),
        (3, None),
        (4, None),
        (5, 2),
        (7, 0),
        (9, 2),
    ]


def test_duplicates_include_first_occurrence_and_null_keys(sample):
    duplicates_df = groups.find_duplicate_rows(sample, ["key"]).select(
        "row_pos", "occurrences"
    )
    assert rows(duplicates_df) == [(2, 3), (3, 2), (4, 2), (5, 3), (9, 3)]


def test_null_keys_match_only_in_null_safe_joins(spark, sample):
    values = [(None, "none"), ("b", "x"), ("b", "y"), ("", "z")]
    labels = table(spark, "key string, label string", *values)
    joined = (
        joins.left_join(sample, labels, "key")
        .filter("row_pos < 8")
        .select("row_pos", "label")
    )
    assert rows(joined) == [
        (2, None),
        (3, "none"),
        (4, "none"),
        (5, None),
        (7, "x"),
        (7, "y"),
    ]
    assert positions(joins.star_join(sample, {"key": labels})) == [7, 7]
    assert positions(joins.semi_join(sample, labels, "key")) == [7]
    assert positions(joins.semi_join(sample, labels, "key", match_nulls=True)) == [
        3,
        4,
        7,
    ]


def test_skew_join_rejects_full_outer_join(sample):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(sample, sample, "key", "full")


def test_primary_and_foreign_key_checks(spark, sample):
    existing_df = table(spark, "key string", ("b",))
    assert rows(
        constraints.check_primary_key(sample.filter("row_pos > 3"), ["key"])
    ) == [
        (None, 1),
        ("a", 2),
    ]
    assert ("b", 2) in rows(constraints.check_primary_key(sample, ["key"], existing_df))
    assert rows(constraints.check_foreign_key(sample, ["key"], existing_df)) == [
        ("a", 3)
    ]


def test_conform_schema_resolves_columns_by_name_and_rejects_truncation(spark):
    def conform_customer(state: str):
        names = "customer_state, customer_city, customer_zip_code_prefix, customer_unique_id"
        df = spark.createDataFrame([(state, "x", "01046", 7)], names.split(", "))
        return rows(constraints.conform_schema(df, DIM_CUSTOMERS))

    assert conform_customer("😀" * 5) == [("7", 1046, "x", "😀" * 5)]
    with pytest.raises(SparkRuntimeException, match="dim_customers.customer_state"):
        conform_customer("SP    ")


def test_ids_and_running_totals_continue_across_partitions(spark):
    values = [(n % 3 == 0, -(n**3), Decimal(n - 100).scaleb(-2)) for n in range(500)]
    df = table(spark, "flag boolean, place long, amount decimal(10,2)", *values)
    sorted_rows = sorted(values, key=lambda row: row[1])
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = ordering.add_dense_id(df, "id", ["place"])
        valid_df, rejected_df = ordering.split_with_dense_ids(
            df, col("flag"), "id", ["place"]
        )
        running_totals_df = ordering.add_running_totals(
            df, ["place"], {"so_far": "amount"}
        )

    def add_row_numbers(records):
        return rows((*row, n) for n, row in enumerate(records, start=1))

    assert len(numbered_df.inputFiles()) == 8
    assert rows(numbered_df) == add_row_numbers(sorted_rows)
    assert rows(valid_df) == add_row_numbers(row for row in sorted_rows if not row[0])
    assert rows(rejected_df) == add_row_numbers(row for row in sorted_rows if row[0])
    totals = accumulate(row[2] for row in sorted_rows)
    assert rows(running_totals_df) == rows(
        (*row, total) for row, total in zip(sorted_rows, totals)
    )


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled = random.Random(1).sample(range(300), 300)
    edges = list(zip(shuffled, shuffled[1:]))
    edges += [(n, n + 1) for n in range(1000, 1100)]
    edges += [(2999, n) for n in range(2000, 2200)] + [
        (2999, 2000),
        (5000, 5000),
        (6000, None),
    ]
    components_df = connected_components(table(spark, "a int, b int", *edges))
    members = [*range(1, 300), *range(1001, 1101), *range(2001, 2200), 2999]
    assert rows(components_df) == rows((node, node // 1000 * 1000) for node in members)


def test_start_of_hour_does_not_shift_timestamps_in_dst_gap(spark):
    orders = make_export_df(
        spark, "orders", [{"order_approved_at": datetime(2023, 3, 12, 2, 30)}]
    )
    assert rows(orders.select(start_of_hour("order_approved_at"))) == [
        (datetime(2023, 3, 12, 2),)
    ]
