"""PageRank over the co-purchase graph, where an edge connects products bought in the same order.

Edges from ordinary orders are materialised. A bulk order forms a clique, so it is aggregated as a
pool instead: each product contributes once and receives the order's total minus its own share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from starmart.mining.baskets import Baskets, BulkOrders
from starmart.operators.columns import union_by_name
from starmart.operators.joins import BROADCAST_BYTES, size_aware_join, skew_join
from starmart.storage.scratch import stage

_BYTES_PER_SCORE = 32
_ITERATIONS_PER_STAGE = 10


def _build_nodes(pairs: DataFrame, bulk: BulkOrders | None) -> DataFrame:
    """Return connected products with their neighbour count, total edge weight and ``node`` id."""

    def select_node_stats(
        df: DataFrame, product_col: str, neighbours: str = "0", weight: str = "0"
    ) -> DataFrame:
        return df.selectExpr(product_col, neighbours, weight).toDF(
            "product_id", "neighbours", "weight"
        )

    if bulk:
        partial_stats = [
            select_node_stats(
                bulk.neighbours(pairs), "product_id", neighbours="neighbours"
            ),
            select_node_stats(bulk.members, "product_id", weight="size - 1"),
            select_node_stats(pairs, "product_a", weight="orders"),
        ]
    else:
        partial_stats = [
            select_node_stats(pairs, "product_a", neighbours="1", weight="orders")
        ]
    sums = (F.sum(name).alias(name) for name in ("neighbours", "weight"))
    nodes = (
        union_by_name(partial_stats)
        .groupBy("product_id")
        .agg(*sums)
        .filter("weight > 0")
    )
    return stage(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


class _CopurchaseGraph:
    """Staged co-purchase graph. ``part`` is the normalised weight of an edge or pool membership."""

    def __init__(self, baskets: Baskets):
        symmetric_pairs_expr = "stack(2, product_a, product_b, product_b, product_a) AS (product_a, product_b)"
        pairs = stage(baskets.ordinary_pairs(), "pairs").selectExpr(
            symmetric_pairs_expr, "orders"
        )
        self.nodes = _build_nodes(pairs, baskets.bulk)
        self.size = self.nodes.count()
        self._score_bytes = self.size * _BYTES_PER_SCORE

        sources = self.nodes.selectExpr("product_id AS product_a", "node", "weight")
        targets = self.nodes.selectExpr("product_id AS product_b", "node AS target")
        edges = skew_join(skew_join(pairs, sources, "product_a"), targets, "product_b")
        edges = edges.selectExpr("node", "target", "orders / weight AS part")
        self.pools = None
        if baskets.bulk:
            members = skew_join(baskets.bulk.members, self.nodes, "product_id")
            self.pools = stage(
                members.selectExpr("order_id", "node", "1 / weight part"), "pools"
            )
            edges = edges.union(self.pools.selectExpr("node", "node", "-part"))
        self.links = stage(edges, "links")
        if self.pools is None and self._score_bytes <= BROADCAST_BYTES:
            # Repartition once so all iterations reuse the shuffle. Skew is bounded because a
            # target's in-degree cannot exceed the node count.
            self.links = self.links.repartition("target")

    def flows(self, scores: DataFrame) -> DataFrame:
        """Return ``(node, flow)`` contributions that sum to each node's incoming score."""
        edge_contributions = self._carried(self.links, scores, "target").toDF(
            "node", "flow"
        )
        if self.pools is None:
            return edge_contributions
        by_order = self._carried(self.pools, scores, "order_id").groupBy("order_id")
        bulk_contributions = skew_join(
            self.pools, by_order.agg(F.sum("flow").alias("flow")), "order_id"
        )
        return edge_contributions.union(bulk_contributions.select("node", "flow"))

    def _carried(
        self, edges: DataFrame, scores: DataFrame, target_col: str
    ) -> DataFrame:
        scored = size_aware_join(edges, scores, "node", self._score_bytes)
        return scored.selectExpr(target_col, "score * part AS flow")


def compute_copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each connected product's neighbour count and PageRank score. Scores sum to 1."""
    graph = _CopurchaseGraph(baskets)
    uniform_score = 1 / max(graph.size, 1)
    new_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score")

    scores = graph.nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = graph.flows(scores).groupBy("node").agg(new_score)
        # Truncate the lineage. Bulk orders reference the scores twice, which would otherwise
        # double the plan size on every iteration.
        if baskets.bulk or iteration % _ITERATIONS_PER_STAGE == 0:
            scores = stage(scores, "scores")
    return graph.nodes.join(scores, "node").select("product_id", "neighbours", "score")
