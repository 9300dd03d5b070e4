"""Detection of hot keys, which have too many rows for a single task.

Detection only affects how work is distributed. Results do not depend on which keys are detected.
"""

import warnings
from dataclasses import dataclass, field
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, desc, isnull, lit, when

from starmart.functions.sql_text import identifier
from starmart.operators.columns import union_by_name

# Session setting: approximate row count at which a key is spread across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.starmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# The sampling rate is set so that a key at the threshold is sampled about this many times.
_MIN_SAMPLE_HITS = 20
# Approximate number of sampled rows per shard of a hot key.
_SAMPLE_HITS_PER_SHARD = 5
# Caps the number of hot keys. Any key left out has less than 1/2000 of the probed rows.
_MAX_HOT_KEYS = 2_000
_SAMPLING_RANGE = 2**30

#: A DataFrame and its key column. If more columns follow, only distinct combinations are counted.
Probe = tuple[DataFrame, *tuple[str, ...]]


@dataclass(frozen=True)
class HotKeys:
    """A column's hot key values, as strings, mapped to the number of shards each needs.

    ``None`` can be a hot key.
    """

    shards: dict[str | None, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shards)

    @property
    def values(self) -> tuple[str | None, ...]:
        """The hot key values, most frequent first."""
        return tuple(self.shards)

    def include(self, key: str) -> Column:
        """Return a non-null boolean column that is true where ``key`` is a hot key."""
        is_hot = col(key).cast("string").isin([v for v in self.shards if v is not None])
        return when(isnull(key), None in self.shards).otherwise(is_hot)

    def shard_counts(self, key: str, max_shards: int) -> Column:
        """Return the shard count for each row's key, capped at ``max_shards``; 1 if not hot."""
        counts = lit(1)
        for count in sorted(set(self.shards.values())):
            matching_keys = HotKeys(
                {value: n for value, n in self.shards.items() if n == count}
            )
            counts = when(matching_keys.include(key), min(count, max_shards)).otherwise(
                counts
            )
        return counts


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_one_partition(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the target partition size."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).filesMaxPartitionBytes()


def find_hot_join_keys(*probes: Probe) -> list[HotKeys]:
    """Run ``find_hot_keys`` on the right sides of joins, unless Spark will broadcast them all."""
    broadcast_threshold = _get_sql_conf(probes[0][0]).autoBroadcastJoinThreshold()
    if all(_estimate_size_bytes(df) <= broadcast_threshold for df, *_ in probes):
        return [HotKeys() for _ in probes]
    return find_hot_keys(*probes)


def find_hot_keys(*probes: Probe) -> list[HotKeys]:
    """Estimate the hot keys of every probe in a single lightweight sampling job."""
    spark = probes[0][0].sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_hits = min(_MIN_SAMPLE_HITS, row_threshold)

    def hash_probe_rows(
        index: int, df: DataFrame, key: str, *distinct_cols: str
    ) -> DataFrame:
        columns = [identifier(name) for name in (key, *distinct_cols)]
        hash_input = (
            ", ".join(columns) if distinct_cols else "monotonically_increasing_id()"
        )
        key_expr = f"string({columns[0]}) AS value"
        hash_expr = f"xxhash64({hash_input}) AS draw"
        return df.selectExpr(f"{index} AS probe", key_expr, hash_expr)

    key_counts = (
        union_by_name(
            hash_probe_rows(index, *probe) for index, probe in enumerate(probes)
        )
        .filter(
            f"pmod(draw, {_SAMPLING_RANGE}) < {_SAMPLING_RANGE * min_hits // row_threshold}"
        )
        .groupBy("probe", "value")
        .agg(approx_count_distinct("draw", 0.15).alias("seen"))
        .filter(f"seen >= {min_hits}")
        .orderBy(desc("seen"))
        .take(_MAX_HOT_KEYS + 1)
    )
    if len(key_counts) > _MAX_HOT_KEYS:
        warnings.warn(
            f"over {_MAX_HOT_KEYS} keys are hot; those of up to about "
            f"{key_counts.pop().seen * row_threshold // min_hits} rows each stay in one task",
            stacklevel=2,
        )
    hot_keys = [HotKeys() for _ in probes]
    for row in key_counts:
        hot_keys[row.probe].shards[row.value] = 2 ** max(
            ceil(log2(row.seen / _SAMPLE_HITS_PER_SHARD)), 1
        )
    return hot_keys
