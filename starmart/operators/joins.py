"""Equi-joins that handle skewed join keys.

Spark broadcasts a side if it is small enough and shuffles otherwise. A broadcast hint is used only
when the caller has measured that side's size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
)

from starmart.functions.sql_text import identifier
from starmart.operators.filters import drop_nulls
from starmart.operators.skew import HotKeys, find_hot_keys

BROADCAST_BYTES = 32 * 2**20

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared column names so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from their own shuffle and no
    later step relies on the join's partitioning. A plain join to a side aggregated by the join key,
    such as any dimension, does not qualify and leaves the hot key in one task. A null-safe join is
    partitioned by derived expressions, so it shares no shuffle with adjacent aggregations.

    Inner joins are split on both sides; left outer, semi and anti joins on the left only. Two
    consecutive joins on the same key do share a shuffle, so join the sides with unique keys first.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_right_{key}" for key in keys}
    renamed_right = (
        right if match_nulls else drop_nulls(right, keys)
    ).withColumnsRenamed(aliases)
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in aliases.items()
    )
    return left.join(renamed_right, expr(condition), how).drop(*aliases.values())


def size_aware_join(
    left: DataFrame, right: DataFrame, key: str, right_bytes: int, how: str = "inner"
) -> DataFrame:
    """Broadcast ``right`` if its measured size is within ``BROADCAST_BYTES``; otherwise shuffle."""
    if right_bytes <= BROADCAST_BYTES:
        return left.join(broadcast(right), key, how)
    return skew_join(left, right, key, how)


def partition_key_name(key: str) -> str:
    """Return the name of the partition key column added by ``repartition_by_key``."""
    return f"_gathered_{key}"


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a non-skewed string or binary key so later steps can reuse the shuffle.

    Adds the column ``partition_key_name(key)``, a one-to-one, non-null encoding of ``key``. An
    aggregation that also groups by it, or a ``left_join`` of two such tables, needs no new shuffle.
    """
    non_null_key = expr(f"coalesce(concat(binary({identifier(key)}), X'00'), X'')")
    return df.withColumn(partition_key_name(key), non_null_key).repartition(
        partition_key_name(key)
    )


def left_join(
    left: DataFrame, right: DataFrame, key: str, right_hot_keys: HotKeys | None = None
) -> DataFrame:
    """Perform a many-to-many left outer join in which null keys match each other.

    Spark cannot split the right side of a left join, so hot keys on that side are salted: right
    rows are hashed across as many shards as the key needs, and left rows are replicated to each.
    If ``right`` is expensive to sample, pass the hot keys of a cheaper table with the same keys.
    """
    if (
        partition_key_name(key) in left.columns
        and partition_key_name(key) in right.columns
    ):
        return left.join(right.drop(key), partition_key_name(key), "left")

    hot_keys = (
        find_hot_keys((right, key))[0] if right_hot_keys is None else right_hot_keys
    )
    if not hot_keys:
        return skew_join(left, right, key, "left", match_nulls=True)

    # More than a few shards per partition does not make the hash distribution any more even.
    max_shards = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    shard_count = hot_keys.shard_counts(key, max_shards)
    replicated_left = left.withColumn(
        "_shard", explode(sequence(lit(0), shard_count - 1))
    )
    salted_right = right.withColumns(
        {"_shard": pmod(F.hash(*right.columns), shard_count), "_found": lit(True)}
    )
    joined = skew_join(
        replicated_left, salted_right, [key, "_shard"], "left", match_nulls=True
    )
    # A hot key always matches in at least one shard, so drop its unmatched replicas.
    return joined.filter(col("_found") | ~hot_keys.include(key)).drop(
        "_shard", "_found"
    )


def fill_from_null_key_rows(
    df: DataFrame, is_unmatched: Column, lookup: DataFrame, key: str
) -> DataFrame:
    """Fill the lookup columns of unmatched rows from each null-key row in ``lookup``.

    If ``lookup`` was joined to the right side before a ``left_join``, this gives the same result as
    joining it afterwards, when unmatched rows would look up a null key. Null must not be a hot key.
    """
    aliases = {name: f"_keyless_{name}" for name in lookup.columns if name != key}
    null_key_df = lookup.filter(isnull(key)).withColumnsRenamed(
        aliases | {key: "_keyless"}
    )
    joined = df.join(broadcast(null_key_df), is_unmatched == isnull("_keyless"), "left")
    filled_cols = {name: coalesce(name, alias) for name, alias in aliases.items()}
    return joined.withColumns(filled_cols).drop("_keyless", *aliases.values())


def semi_join(
    df: DataFrame, wanted: DataFrame, key: str, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``wanted``, without duplicating them."""
    return skew_join(df, wanted.select(key).distinct(), key, "left_semi", match_nulls)


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join ``fact`` to ``dimensions``, a mapping of join key to dimension table.

    Fact rows are dropped unless they match every dimension.
    """
    for key, dimension in dimensions.items():
        fact = skew_join(fact, dimension, key)
    return fact
