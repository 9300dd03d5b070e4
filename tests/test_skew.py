"""Test that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starmart.catalog import all_queries
from starmart.operators import joins, skew
from starmart.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from starmart.plans.queries import order_lookup
from tests.support import assert_matches_reference, get_final_plan, settings

# Lower the thresholds so that thousands of rows behave like billions under the default config.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
    HOT_KEY_ROWS_SETTING: "1000",
}
ROW_COUNT = 90_000


def make_skewed_df(spark, hot_key_expr: str = "'0'"):
    key_expr = f"if(id % 3 = 0, {hot_key_expr}, string(1 + id % 4999)) AS key"
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        key_expr, "md5(string(id)) AS payload"
    )


def max_partition_rows(df) -> int:
    by_partition = df.select(spark_partition_id().alias("task"), "payload").groupBy(
        "task"
    )
    return max(
        row[1] for row in by_partition.agg(count("payload"), F.max("payload")).collect()
    )


def test_find_hot_keys_returns_only_hot_keys(spark):
    probes = [(make_skewed_df(spark), "key"), (make_skewed_df(spark, "null"), "key")]
    with settings(spark, LARGE_DATA_SETTINGS):
        results = find_hot_keys(*probes, (spark.range(ROW_COUNT), "id"))
    assert [hot_keys.values for hot_keys in results] == [("0",), (None,), ()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark, how):
    def uses_skew_join(joined) -> bool:
        return "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.max(F.hash(*joined.columns)))
        )

    with settings(spark, LARGE_DATA_SETTINGS):
        fact = make_skewed_df(spark)
        dimension = fact.groupBy("key").count()
        assert not uses_skew_join(fact.join(dimension, "key", how))
        assert uses_skew_join(joins.skew_join(fact, dimension, "key", how))


@pytest.mark.parametrize("hot", ["'0'", "null"])
def test_left_join_salts_right_side_hot_keys(spark, hot):
    with settings(spark, LARGE_DATA_SETTINGS):
        keys = spark.range(5001).selectExpr(f"if(id = 0, {hot}, string(id)) AS key")
        joined = joins.left_join(keys, make_skewed_df(spark, hot), "key")
        assert joined.count() == ROW_COUNT + 1
        assert max_partition_rows(joined) < ROW_COUNT / 10


def test_shard_count_scales_with_key_frequency(spark):
    keys = spark.range(ROW_COUNT).selectExpr(
        "id % 7 AS kind", "if(id < 2000, 'warm', 'hot') AS key"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        hot_keys, hot_keys_after_dedupe = find_hot_keys(
            (keys, "key"), (keys, "key", "kind")
        )
    assert 4 <= hot_keys.shards["warm"] <= 16 and 256 <= hot_keys.shards["hot"] <= 1024
    assert not hot_keys_after_dedupe


def test_warns_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", 2)
    with settings(spark, LARGE_DATA_SETTINGS), pytest.warns(
        UserWarning, match="over 2 keys are hot"
    ):
        (hot_keys,) = find_hot_keys(
            (spark.range(ROW_COUNT).selectExpr("id % 5 AS key"), "key")
        )
    assert len(hot_keys.values) == 2


def test_sales_by_state_category_reuses_shuffles_unless_keys_are_hot(spark, sample_dir):
    def count_shuffles(hot_key_rows: int) -> int:
        overrides = {
            HOT_KEY_ROWS_SETTING: str(hot_key_rows),
            "spark.sql.files.maxPartitionBytes": "100k",
        }
        with settings(spark, LARGE_DATA_SETTINGS | overrides):
            report = all_queries()["sales_by_state_category"](spark, sample_dir)
            assert_matches_reference(report, "sales_by_state_category", sample_dir)
            return get_final_plan(report).count("- Exchange hashpartitioning")

    assert count_shuffles(hot_key_rows=20_000) <= 15 < count_shuffles(hot_key_rows=3)


def test_size_aware_join_broadcasts_only_within_threshold(spark):
    def get_join_plan(size_bytes: int) -> str:
        return get_final_plan(
            joins.size_aware_join(spark.range(9), spark.range(3), "id", size_bytes)
        )

    with settings(spark, LARGE_DATA_SETTINGS):
        assert "Broadcast" in get_join_plan(joins.BROADCAST_BYTES)
        assert "Broadcast" not in get_join_plan(joins.BROADCAST_BYTES + 1)


@pytest.mark.parametrize(
    "name",
    [
        "fato_sales",
        "sales_null",
        "fato_payments",
        "payments_null",
        "customer_address_history",
    ],
)
def test_results_match_reference_with_low_hot_key_threshold(spark, dirty_dir, name):
    overrides = {HOT_KEY_ROWS_SETTING: "3", "spark.sql.shuffle.partitions": "3"}
    with settings(spark, LARGE_DATA_SETTINGS | overrides):
        assert_matches_reference(all_queries()[name](spark, dirty_dir), name, dirty_dir)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(order_id,o1)" in get_final_plan(
        order_lookup(spark, sample_dir, "o1")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            all_queries()["sales_by_state_category"](spark, sample_dir)
        )
    assert "shop_reviews" in plan
    assert not any(
        unused in plan for unused in ("shop_payments", "review_comment", "seller_id")
    )
