"""Deduplication and group totals.

Each operator is an aggregation, so hot keys are partially aggregated before the shuffle.
Totals needed on every row are joined back; a window would sort all of a key's rows in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, min_by, when

from starmart.functions.nulls import any_null
from starmart.functions.sql_text import identifier
from starmart.operators.columns import union_with_label
from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.schemas import COPIES, POSITION


def distinct_rows(df: DataFrame, order_by: str = POSITION) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping its minimum. Nulls compare equal."""
    value_cols = [name for name in df.columns if name != order_by]
    return df.groupBy(*value_cols).agg(F.min(order_by).alias(order_by))


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    # One aggregate per column, rather than one over a struct, lets Spark prune unused columns.
    value_cols = (identifier(name) for name in df.columns if name not in keys)
    agg_exprs = (
        expr(f"{agg_func}({col}, {identifier(order_by)}) AS {col}")
        for col in value_cols
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: str = POSITION
) -> DataFrame:
    """Keep each key's row with the lowest ``order_by``, which must be unique within a key."""
    return _one_row_per_key(df, keys, order_by, "min_by")


def dedupe_last(
    df: DataFrame, keys: Sequence[str], order_by: str = POSITION
) -> DataFrame:
    """Keep each key's row with the highest ``order_by``, which must be unique within a key."""
    return _one_row_per_key(df, keys, order_by, "max_by")


def _totals(sums: Mapping[str, str], counts: Mapping[str, str]) -> dict[str, Column]:
    return {
        **{
            alias: expr(f"coalesce(sum({identifier(name)}), 0)")
            for alias, name in sums.items()
        },
        **{
            alias: expr(f"int(count({identifier(name)}))")
            for alias, name in counts.items()
        },
    }


def aggregate_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute sums and counts per key, excluding keys that contain a null.

    ``sums`` and ``counts`` map each output column name to the input column to sum or count.
    Both ignore nulls and return 0 when a group has no non-null values.
    """
    totals = [
        total.alias(alias) for alias, total in _totals(sums or {}, counts or {}).items()
    ]
    return drop_nulls(df, keys).groupBy(*keys).agg(*totals)


def collapse_groups(
    df: DataFrame,
    keys: Sequence[str],
    firsts: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    counts: Mapping[str, str] | None = None,
    order_by: str = POSITION,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key: its lowest ``order_by``, that row's ``firsts``, and totals.

    ``sums`` and ``counts`` work as in ``aggregate_group_totals``. A key containing a null keeps
    its row but gets null totals, since they cannot be attributed to a known key. ``per`` lists
    additional grouping columns, in which nulls do not affect the totals.
    """
    key_not_null = ~any_null(keys)
    totals = _totals(sums or {}, counts or {})
    return df.groupBy(*per, *keys).agg(
        F.min(order_by).alias(order_by),
        *(min_by(name, order_by).alias(name) for name in firsts),
        *(when(key_not_null, total).alias(alias) for alias, total in totals.items()),
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``aggregate_group_totals`` onto each row. Totals are null if the key contains a null."""
    return skew_join(df, aggregate_group_totals(df, keys, sums, counts), keys, "left")


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], output_col: str = "occurrences"
) -> DataFrame:
    """Return all rows with a duplicate key, along with the key's row count. Nulls compare equal."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias(output_col))
        .filter(F.col(output_col) > 1)
    )
    return skew_join(df, duplicate_keys, keys, match_nulls=True)


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total rows and the rows with nulls in each table, including empty tables.

    Rows are weighted by ``copies`` if the table has that column.
    """

    def count_rows(df: DataFrame) -> DataFrame:
        copies = F.col(COPIES) if COPIES in df.columns else lit(1)
        weights = {
            "row_count": copies,
            "rows_with_nulls": when(any_null(df.columns), copies),
        }
        return df.agg(
            *(coalesce(F.sum(n), lit(0)).alias(alias) for alias, n in weights.items())
        )

    return union_with_label(
        {name: count_rows(df) for name, df in tables.items()}, "table_name"
    )
