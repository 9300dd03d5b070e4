"""Consecutive ids, running totals and lag/lead values over a total order, without a global window.

Rows are range-partitioned, sorted and staged, which fixes the sampled range boundaries. Each range
is then processed independently and offset by the preceding ranges. Only one summary row per range
is collected, and there are no more ranges than shuffle partitions. The sort key must be unique:
this makes results deterministic and lets the sort split a hot leading key across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
)
from pyspark.sql.types import ArrayType, DataType

from starmart.operators.joins import skew_join
from starmart.operators.skew import HotKeys
from starmart.schemas import LONG
from starmart.storage.scratch import stage

SortOrder = Sequence[Column | str]

_RANGE = "_range"
_SLOT = "_slot"
_SIDE = "_side"


def _stage_sorted_ranges(
    df: DataFrame, order_by: SortOrder, drop: Sequence[str] = ()
) -> DataFrame:
    """Sort and stage ``df`` with a range id and a slot number that is consecutive in each range."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {_RANGE: spark_partition_id(), _SLOT: monotonically_increasing_id()}
    return stage(sorted_df.withColumns(position_cols).drop(*drop), "sorted")


def _lookup_by_range(values: Mapping[int, object], dtype: DataType) -> Column:
    """Look up the numeric value for each row's range id in a constant array."""
    values_csv = ",".join(
        str(values.get(i, 0)) for i in range(max(values, default=0) + 1)
    )
    return split(lit(values_csv), ",").cast(ArrayType(dtype))[col(_RANGE)]


def _collect_slot_bounds(sorted_df: DataFrame, *group_by: str) -> list[Row]:
    slot_bounds = sorted_df.groupBy(_RANGE, *group_by).agg(
        F.min(_SLOT).alias("first_slot"), count("*").alias("rows")
    )
    return sorted(slot_bounds.collect())


def _numbered(
    sorted_df: DataFrame, slot_bounds: Sequence[Row], output_col: str
) -> DataFrame:
    offsets, next_id = {}, 1
    for bounds in slot_bounds:
        offsets[bounds[_RANGE]] = next_id - bounds.first_slot
        next_id += bounds.rows
    return sorted_df.withColumn(
        output_col, col(_SLOT) + _lookup_by_range(offsets, LONG)
    ).drop(_RANGE, _SLOT)


def add_dense_id(
    df: DataFrame, output_col: str, order_by: SortOrder, drop: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive ids 1..N in sort order. The ``drop`` columns are removed after sorting."""
    sorted_df = _stage_sorted_ranges(df, order_by, drop)
    return _numbered(sorted_df, _collect_slot_bounds(sorted_df), output_col)


def split_with_dense_ids(
    df: DataFrame,
    reject_condition: Column,
    output_col: str,
    order_by: SortOrder,
    drop: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, each numbered from 1 in sort order, using one sort."""
    flagged_df = df.withColumn(_SIDE, coalesce(reject_condition, lit(False)))
    sorted_df = _stage_sorted_ranges(flagged_df, [_SIDE, *order_by], drop)
    slot_bounds = _collect_slot_bounds(sorted_df, _SIDE)

    def number_subset(is_rejected: bool) -> DataFrame:
        subset_df = sorted_df.filter(col(_SIDE) == is_rejected).drop(_SIDE)
        return _numbered(
            subset_df,
            [row for row in slot_bounds if row[_SIDE] == is_rejected],
            output_col,
        )

    return number_subset(False), number_subset(True)


def add_running_totals(
    df: DataFrame, order_by: SortOrder, totals: Mapping[str, Column | str]
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry in ``totals``. Values must be non-null."""
    sorted_df = _stage_sorted_ranges(df, order_by)
    sums_df = sorted_df.groupBy(_RANGE).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    range_sums = sorted(sums_df.collect())
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_SLOT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        dtype = sums_df.schema[name].dataType
        offsets, total = {}, 0
        for row in range_sums:
            offsets[row[_RANGE]] = total
            total += row[name]
        return (
            F.sum(totals[name]).over(window) + _lookup_by_range(offsets, dtype)
        ).cast(dtype)

    return sorted_df.withColumns(
        {name: build_running_total(name) for name in totals}
    ).drop(_RANGE, _SLOT)


def row_number_by_key(
    df: DataFrame, key: str, output_col: str, order_by: SortOrder
) -> DataFrame:
    """Add a ``row_number`` within each key in sort order, even for keys too large for one task."""
    numbered_df = add_dense_id(df, output_col, [key, *order_by])
    first_ids = numbered_df.groupBy(key).agg(F.min(output_col).alias("_start"))
    return (
        skew_join(numbered_df, first_ids, key, match_nulls=True)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def with_adjacent_value(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    value_col: str,
    offset: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``place``, the row number within the key, and ``neighbour``, the lag or lead value.

    ``offset`` is -1 for the previous row and 1 for the next. Non-skewed keys use a window. Rows
    of ``hot_keys`` are instead numbered across tasks and get the adjacent value from a self-join.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    window_cols = {
        "place": row_number().over(window).cast(LONG),
        "neighbour": lead(value_col, offset).over(window),
    }
    if not hot_keys:
        return df.withColumns(window_cols)

    numbered_df = row_number_by_key(
        df.filter(hot_keys.include(key)), key, "place", order_by
    )
    shifted_df = numbered_df.select(
        key, (col("place") - offset).alias("place"), col(value_col).alias("neighbour")
    )
    joined = skew_join(
        numbered_df, shifted_df, [key, "place"], "left", match_nulls=True
    )
    return (
        df.filter(~hot_keys.include(key)).withColumns(window_cols).unionByName(joined)
    )
