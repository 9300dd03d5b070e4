"""Row count summaries of the fact and reject tables, computed without materializing them.

A fact table contains every combination of an order's source rows, and null keys match each other,
so a few null-key rows can fan out into billions. Each source is therefore first aggregated to its
join key, null pattern and number of ``copies``. The joins then multiply counts instead of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.functions.nulls import any_null
from starmart.operators.columns import union_by_name, with_columns_evaluated_once
from starmart.operators.constraints import build_limit_violation_conditions
from starmart.operators.joins import skew_join
from starmart.operators.packing import pack_ids, unpack_ids
from starmart.plans.facts import (
    aggregate_order_lines,
    orders_with_amount_paid,
    aggregate_payments_by_type,
)
from starmart.plans.star import build_single_source_tables
from starmart.schemas import (
    COPIES,
    FATO_PAYMENTS,
    FATO_SALES,
    PAYMENTS_NULL,
    POSITION,
    SALES_NULL,
    Table,
)
from starmart.session import run_concurrently
from starmart.sources.exports import Exports
from starmart.storage.scratch import stage


def summarize_null_patterns(exports: Exports) -> dict[str, DataFrame]:
    """Return all eight tables, with the joined ones summarized by ``order_id`` and null pattern."""
    summaries = (spec.sides(spec.patterns()) for spec in _build_fact_specs(exports))
    return reduce(dict.__or__, summaries, build_single_source_tables(exports))


def summarize_oversized_rows(exports: Exports) -> dict[str, DataFrame]:
    """Return all eight tables, with the joined ones as summaries that keep all oversized values."""
    spark = exports.orders.sparkSession
    summaries = run_concurrently(
        spark, *(spec.oversized for spec in _build_fact_specs(exports.packed()))
    )
    single_source_tables = {
        name: unpack_ids(df)
        for name, df in build_single_source_tables(exports.packed()).items()
    }
    return reduce(dict.__or__, summaries, single_source_tables)


def _with_unit_count(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*(columns or ["*"]), f"1L AS {COPIES}")


def _mask_and_aggregate(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Mask non-null values outside ``keep_cols`` and sum the ``copies`` of identical rows.

    The mask value is 0 because it never exceeds a column limit.
    """
    group_exprs = [
        (
            name
            if name in keep_cols
            else f"if({name} IS NULL, null, CAST('0' AS {dtype})) AS {name}"
        )
        for name, dtype in df.dtypes
        if name != COPIES
    ]
    return df.groupBy(*map(expr, group_exprs)).agg(F.sum(COPIES).alias(COPIES))


def _times(
    left: DataFrame, right: DataFrame, key: str = "order_id", how: str = "left"
) -> DataFrame:
    joined = skew_join(
        left, right.withColumnRenamed(COPIES, "_times"), key, how, match_nulls=True
    )
    return joined.withColumn(COPIES, expr(f"{COPIES} * coalesce(_times, 1)")).drop(
        "_times"
    )


@dataclass(frozen=True)
class _Branch:
    """A fact table input keyed by order, with an optional lookup table joined on ``key``."""

    rows: DataFrame
    key: str | None = None
    lookup: DataFrame | None = None

    def looked_up(self, df: DataFrame) -> DataFrame:
        return (
            _times(df, _mask_and_aggregate(self.lookup, self.key), self.key)
            if self.key
            else df
        )

    def per_order(self) -> DataFrame:
        return _mask_and_aggregate(self.looked_up(self.rows), "order_id")

    def staged(self) -> tuple["_Branch", DataFrame]:
        """Stage and return this branch and its ``per_order`` summary to avoid recomputation."""
        branch = replace(self, rows=stage(self.rows, "branch"))
        return branch, stage(branch.per_order(), "per-order")

    def covering(self, order_ids: DataFrame) -> "_Branch":
        """Return this branch padded with a row of nulls for each missing order id."""
        existing_ids = self.rows.select("order_id").distinct()
        missing_ids = skew_join(
            order_ids, existing_ids, "order_id", "left_anti", match_nulls=True
        )
        padded_df = self.rows.unionByName(
            _with_unit_count(missing_ids), allowMissingColumns=True
        )
        return _Branch(padded_df, self.key, self.lookup)


class _FactSpec:
    """A fact table defined as the cross product of all branches for each order in ``base``."""

    def __init__(self, fact: Table, rejects: Table, base: _Branch, *others: _Branch):
        self._fact, self._rejects = fact, rejects
        order_ids = base.rows.select("order_id").distinct()
        self._branches = [base, *(branch.covering(order_ids) for branch in others)]

    def sides(self, df: DataFrame) -> dict[str, DataFrame]:
        """Split ``df`` into complete fact rows and rejected rows, keyed by table name.

        The null check is not pushed below the joins, so both outputs share them.
        """
        flagged_df = with_columns_evaluated_once(
            df, {"_rejected": any_null(df.columns)}
        )
        return {
            table.name: flagged_df.filter(col("_rejected") == is_rejected).drop(
                "_rejected"
            )
            for table, is_rejected in ((self._fact, False), (self._rejects, True))
        }

    def patterns(self) -> DataFrame:
        return _join_branch_counts([branch.per_order() for branch in self._branches])

    def oversized(self) -> dict[str, DataFrame]:
        spark = self._branches[0].rows.sparkSession
        staged_branches = run_concurrently(
            spark, *(branch.staged for branch in self._branches)
        )
        branches, branch_counts = map(list, zip(*staged_branches))
        oversized_df = stage(
            union_by_name(self._oversized_parts(branches, branch_counts)), "oversized"
        )
        tables = self.sides(unpack_ids(oversized_df))

        # Surrogate ids count up from 1, so the fact's row count determines which are too long.
        min_oversized_id = 10 ** self._fact.columns[self._fact.surrogate_id].length
        if min_oversized_id < 2**63:
            row_count = (
                _join_branch_counts(branch_counts)
                .dropna()
                .agg(F.sum(COPIES))
                .first()[0]
                or 0
            )
            ids = spark.range(min_oversized_id, max(row_count + 1, min_oversized_id))
            ids = ids.toDF(self._fact.surrogate_id)
            tables[self._fact.name] = tables[self._fact.name].unionByName(
                _with_unit_count(ids), True
            )
        return tables

    def _oversized_parts(
        self, branches: list[_Branch], branch_counts: list[DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield joined counts for each source's oversized rows, masking other sources' values."""
        for index, branch in enumerate(branches):
            other_counts = branch_counts[:index] + branch_counts[index + 1 :]
            source_cols = [
                name for name in branch.rows.columns if index == 0 or name != "order_id"
            ]
            oversized_df = branch.looked_up(self._over_limit(branch.rows, source_cols))
            yield _mask_and_aggregate(
                _join_branch_counts([oversized_df, *other_counts]), *source_cols
            )
            if branch.key:
                source_cols = [
                    name for name in branch.lookup.columns if name != branch.key
                ]
                oversized_lookup = stage(
                    self._over_limit(branch.lookup, source_cols), "oversized-lookups"
                )
                matched_df = skew_join(
                    branch.rows,
                    oversized_lookup,
                    branch.key,
                    "left_semi",
                    match_nulls=True,
                )
                key_counts = _mask_and_aggregate(
                    _join_branch_counts([matched_df, *other_counts]), branch.key
                )
                yield _mask_and_aggregate(
                    _times(oversized_lookup, key_counts, branch.key, "inner"),
                    *source_cols,
                )

    def _over_limit(self, df: DataFrame, columns: list[str]) -> DataFrame:
        conditions = [
            *build_limit_violation_conditions(self._fact).items(),
            *build_limit_violation_conditions(self._rejects).items(),
        ]
        exceeds_limit = " OR ".join(
            cond for name, cond in conditions if name in columns
        )
        return pack_ids(unpack_ids(df).filter(exceeds_limit))


def _join_branch_counts(branch_counts: list[DataFrame]) -> DataFrame:
    return reduce(partial(_times, how="inner"), branch_counts)


def _build_fact_specs(exports: Exports) -> list[_FactSpec]:
    customers = _with_unit_count(exports.customers, "customer_id", "customer_unique_id")
    customer_lookup = ("customer_id", customers)
    distinct_customer_lookup = ("customer_id", customers.distinct())
    category_lookup = "product_id", _with_unit_count(
        exports.products, "product_id", "product_category_name"
    )
    sales = (
        _Branch(
            _with_unit_count(orders_with_amount_paid(exports).drop("order_pos")),
            *customer_lookup,
        ),
        _Branch(
            _with_unit_count(exports.reviews, "order_id", "review_id", "review_score")
        ),
        _Branch(
            _with_unit_count(aggregate_order_lines(exports.order_items).drop(POSITION)),
            *category_lookup,
        ),
    )
    payments = (
        _Branch(
            _with_unit_count(
                aggregate_payments_by_type(exports.payments).drop(POSITION)
            )
        ),
        _Branch(
            _with_unit_count(exports.orders, "order_id", "customer_id").distinct(),
            *distinct_customer_lookup,
        ),
        _Branch(
            _with_unit_count(exports.order_items, "order_id", "product_id").distinct(),
            *category_lookup,
        ),
    )
    return [
        _FactSpec(FATO_SALES, SALES_NULL, *sales),
        _FactSpec(FATO_PAYMENTS, PAYMENTS_NULL, *payments),
    ]
