"""Check market basket, graph and text mining against brute-force references and known results."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starmart.mining import queries
from starmart.mining.baskets import Baskets, find_copurchase_pairs
from starmart.mining.centrality import compute_copurchase_rank
from starmart.mining.identity import resolve_identities
from starmart.mining.themes import find_complaint_themes
from starmart.sources.exports import read_export
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    make_export_df,
    make_exports,
    read_shop,
    rows,
    settings,
    sql,
    table,
)


def reference_pagerank(items: list[dict], iterations: int) -> list[tuple]:
    baskets = defaultdict(set)
    graph = defaultdict(Counter)
    for item in items:
        if None not in (item["order_id"], item["product_id"]):
            baskets[item["order_id"]].add(item["product_id"])
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            graph[a][b] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        contribs = {a: scores[a] / graph[a].total() for a in graph}
        incoming = {
            a: sum(contribs[b] * weight for b, weight in graph[a].items())
            for a in graph
        }
        scores = {a: 0.15 / len(graph) + 0.85 * incoming[a] for a in graph}
    return [(a, len(graph[a]), scores[a]) for a in graph]


@pytest.mark.parametrize(
    "name",
    ["products_bought_together", "frequent_category_sets", "customer_identity_groups"],
)
def test_query_matches_reference_on_sample_data(spark, sample_dir, name):
    assert_matches_reference(
        getattr(queries, name)(spark, sample_dir), name, sample_dir
    )


def test_pagerank_matches_reference_power_iteration(spark, sample_dir):
    expected = reference_pagerank(read_shop(sample_dir, "order_items"), 20)
    assert_same_rows(queries.product_copurchase_rank(spark, sample_dir), expected)


def test_pagerank_matches_reference_without_broadcast(spark, dirty_dir, monkeypatch):
    monkeypatch.setattr("starmart.mining.centrality._BYTES_PER_SCORE", 2**40)
    expected = reference_pagerank(read_shop(dirty_dir, "order_items"), 20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(queries.product_copurchase_rank(spark, dirty_dir), expected)


@pytest.mark.parametrize("bulk_order_rows", [0, 4])
def test_results_are_independent_of_bulk_order_threshold(
    spark, dirty_dir, bulk_order_rows
):
    baskets = Baskets.of(read_export(spark, dirty_dir, "order_items"), bulk_order_rows)
    assert_matches_reference(
        find_copurchase_pairs(baskets), "products_bought_together", dirty_dir
    )
    expected = reference_pagerank(read_shop(dirty_dir, "order_items"), 3)
    assert_same_rows(compute_copurchase_rank(baskets, 3), expected)


def test_overlapping_bulk_orders_yield_exact_degrees_without_pair_explosion(spark):
    size = 100_000
    shared_items_df = spark.range(2 * size).selectExpr(
        "string(id % 2)", "string(id DIV 2)"
    )
    unique_items_df = table(
        spark, "order_id string, product_id string", ("0", "a"), ("1", "b"), ("1", "c")
    )
    ranks_df = compute_copurchase_rank(
        Baskets.of(unique_items_df.union(shared_items_df)), iterations=1
    )
    degree_counts = dict(ranks_df.groupBy("neighbours").count().collect())
    assert degree_counts == {size: 1, size + 1: 2, size + 2: size}


def test_full_catalog_order_avoids_pair_explosion(spark):
    size = 100_000
    bulk_order_df = spark.range(size).selectExpr(
        "'all' AS order_id", "string(id) AS product_id"
    )
    small_order_df = table(
        spark,
        "order_id string, product_id string",
        ("s", "1"),
        ("s", "2"),
        ("s", "new"),
    )
    baskets = Baskets.of(bulk_order_df.union(small_order_df))

    assert rows(find_copurchase_pairs(baskets)) == [("1", "2", 2, 2, 2, 1.0)]
    ranks_df = compute_copurchase_rank(baskets, iterations=2)
    degree_counts = dict(ranks_df.groupBy("neighbours").count().collect())
    assert degree_counts == {2: 1, size - 1: size - 2, size: 2}
    assert ranks_df.groupBy().sum("score").first()[0] == pytest.approx(1)


def test_identity_resolution_links_customers_only_through_their_own_identifiers(spark):
    def make_rows(columns: str, *values: str) -> list[dict]:
        return [dict(zip(columns.split(), row.split())) for row in values]

    shop = {
        "customers": make_rows(
            "customer_id customer_unique_id", *(f"c{p} {p}" for p in "abcdefgh")
        ),
        # a and b share an order without a review; c and d share one with a review.
        # e and f are connected only via an orphan order, g and h only via an unmatched customer_id.
        "orders": make_rows(
            "order_id customer_id",
            *("o1 ca", "o1 cb", "o2 cc", "o2 cd"),
            *("o3 ce", "o4 cf", "o5 nobody"),
            *("o6 cg", "o6 nobody", "o7 ch", "o7 nobody"),
        ),
        "reviews": make_rows(
            "order_id review_id",
            *("o1", "o2 r2"),
            *("o3 r3", "o4 r4", "o5 r3", "o5 r4"),
            *("o6 r6", "o7 r7"),
        ),
    }
    groups_df = resolve_identities(make_exports(spark, shop))
    assert groups_df.count() == 8
    assert rows(groups_df.filter("group_size > 1")) == [("c", "c", 2), ("d", "c", 2)]


def test_detects_complaint_themes_and_attributes_them_to_categories(spark):
    # The review comments are synthetic test data.
    filler_text = " ".join(map("".join, permutations("bcdfghjk")))
    comments = [
        *[
            ("vases", 1, f"Bom dia. O {item} chegou quebrado!")
            for item in ("vaso", "pote", "vaso")
        ],
        ("vases", 2, f"{filler_text} CHEGOU QUEBRADO 😠 {filler_text} chegou quebrado"),
        *[("books", 1, "Bom dia, não recebi")] * 3,
        ("unknown", 2, "não o recebi"),
        ("books", 1, "capa feia"),
        ("books", None, "chegou quebrado"),
        ("books", 1, "?!"),
        *[("books", 5, "Bom dia, chegou cedo")] * 14,
        ("books", 4, None),
    ]
    reviews = [
        dict(
            review_id=f"r{n}",
            order_id=f"o{n}",
            review_score=score,
            review_comment_message=text,
        )
        for n, (_, score, text) in enumerate(comments)
    ]
    category_rows = [
        (f"o{n}", name) for n, (name, _, _) in enumerate(comments) if name != "unknown"
    ]
    categories_df = table(
        spark, "order_id string, product_category_name string", *category_rows
    )

    themes_df = find_complaint_themes(
        make_export_df(spark, "reviews", reviews + reviews[:2]), categories_df
    )
    assert_same_rows(
        themes_df,
        [
            (
                "chegou quebrado",
                "o vaso chegou quebrado",
                4,
                "vases",
                4,
                4,
                1.0,
                25 / 4,
            ),
            ("não recebi", "não recebi", 4, "books", 3, 20, 0.15, 0.15 * 25 / 4),
            ("não recebi", "não recebi", 4, None, 1, 1, 1.0, 25 / 4),
        ],
    )


def test_sample_data_yields_few_themes_covering_most_complaints(spark, sample_dir):
    themes_df = queries.review_complaint_themes(spark, sample_dir)
    review_counts = dict(
        themes_df.select("theme", "theme_reviews").distinct().collect()
    )
    complaints_sql = "FROM shop_reviews WHERE review_score <= 2 AND review_comment_message IS NOT NULL"
    assert 5 <= len(review_counts) <= 20
    assert sum(review_counts.values()) > 0.8 * len(sql(sample_dir, complaints_sql))
