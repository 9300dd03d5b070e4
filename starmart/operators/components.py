"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
needs about log(n) iterations even for one long chain, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from starmart.operators.joins import skew_join
from starmart.storage.scratch import drop_staged_table, stage


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    is_not_min = col("low") != col("lowest")
    return skew_join(edges, _find_min_neighbours(edges), "high").select(
        when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_not_min).alias("moved"),
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (the minimum node id).

    Each component's minimum node is omitted from the result, as are isolated nodes.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = stage(edges.filter(col("high") != col("low")).distinct(), "links")
    while True:
        grouped_edges = _small_star(_large_star(edges)).groupBy("high", "low")
        previous_edges = edges
        edges = stage(grouped_edges.agg(bool_or("moved").alias("moved")), "links")
        drop_staged_table(previous_edges)
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
