"""Identity resolution: group person ids that probably belong to the same buyer or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.operators.columns import union_by_name
from starmart.operators.components import connected_components
from starmart.operators.filters import drop_nulls
from starmart.operators.joins import semi_join, skew_join
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage

_PERSON_KEY = "customer_unique_id"


def _min_person_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(_PERSON_KEY).alias(_PERSON_KEY))


def _build_edges_by_key(df: DataFrame, key: str) -> DataFrame:
    """Link persons who share a key to its minimum person id, avoiding pairwise edges."""
    id_bounds = df.groupBy(key).agg(
        F.min(_PERSON_KEY).alias("least"), F.max(_PERSON_KEY).alias("most")
    )
    shared_keys = id_bounds.filter(col("least") != col("most"))
    return skew_join(df, shared_keys, key).select(_PERSON_KEY, "least")


def build_person_edges(exports: Exports) -> DataFrame:
    """Build edges connecting all persons who share a customer record or a review.

    Persons join to reviews through customer records and orders. Persons who share a record are
    already connected, so the next join uses one representative per key to avoid fan-out.
    """
    customers = drop_nulls(exports.customers.select("customer_id", _PERSON_KEY))
    review_keys = drop_nulls(exports.reviews.select("review_id", "order_id"))
    reviewed_orders = semi_join(
        exports.orders.select("order_id", "customer_id"), review_keys, "order_id"
    )
    orders = skew_join(
        reviewed_orders, _min_person_per_key(customers, "customer_id"), "customer_id"
    )
    orders = stage(orders.select("order_id", _PERSON_KEY), "order-holders")
    reviews = skew_join(
        review_keys, _min_person_per_key(orders, "order_id"), "order_id"
    )
    frames_by_key = {"customer_id": customers, "order_id": orders, "review_id": reviews}
    return union_by_name(
        _build_edges_by_key(df, key) for key, df in frames_by_key.items()
    )


def resolve_identities(exports: Exports) -> DataFrame:
    """Return each person's ``group_id`` (the group's minimum person id) and ``group_size``."""
    members = connected_components(build_person_edges(exports)).toDF(
        _PERSON_KEY, "group_id"
    )
    groups = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = groups.withColumn(_PERSON_KEY, col("group_id"))
    linked_persons = skew_join(members, groups, "group_id").unionByName(roots)
    persons = drop_nulls(exports.customers.select(_PERSON_KEY)).distinct()
    return persons.join(linked_persons, _PERSON_KEY, "left").select(
        _PERSON_KEY,
        coalesce("group_id", _PERSON_KEY).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
