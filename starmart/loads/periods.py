"""Incremental warehouse loads by period, and a dry-run diff of a full rebuild."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from starmart.loads.reporting import Tables, load_report, rows_of, with_rows_built
from starmart.loads.sales import split_orders_at
from starmart.operators.columns import union_by_name, union_with_label
from starmart.operators.filters import split_on_null
from starmart.operators.joins import semi_join, skew_join
from starmart.operators.packing import pack_ids, packed, unpack_ids
from starmart.plans.star import build_tables
from starmart.quality.integrity import screen
from starmart.schemas import STAR, TABLES
from starmart.session import run_concurrently
from starmart.sources.exports import ORDER_SOURCES, Exports
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

# Entity keys of the customer and product tables, whose entities recur across periods.
_CROSS_PERIOD_ENTITY_KEYS = {
    "dim_customers": "customer_unique_id",
    "dim_products": "product_id",
    "products_null": "product_id",
}
# The entity key column of each table.
_ENTITY_KEYS = (
    dict.fromkeys(TABLES, "order_id")
    | _CROSS_PERIOD_ENTITY_KEYS
    | {"dim_orders": "customer_id"}
)


def split_exports_at(exports: Exports, cutoff_date: date) -> tuple[Exports, Exports]:
    """Split the exports into orders first purchased before ``cutoff_date`` and all other rows.

    The earlier exports hold only the customers and products they reference; the later ones hold all.
    """
    spark = exports.orders.sparkSession
    packed_exports = exports.packed()
    earlier_orders = pack_ids(split_orders_at(exports.orders, cutoff_date)[0])
    order_ids = stage(
        earlier_orders.selectExpr("order_id", "true AS _earlier"), "earlier-orders"
    )

    def flag_earlier_rows(source: str) -> DataFrame:
        return stage(
            skew_join(packed_exports[source], order_ids, "order_id", "left"),
            f"marked-{source}",
        )

    def filter_referenced_rows(
        source: str, referenced_by: str, join_key: str
    ) -> DataFrame:
        return stage(
            semi_join(packed_exports[source], earlier[referenced_by], join_key),
            f"earlier-{source}",
        )

    def to_exports(tables: Tables) -> Exports:
        return exports.replace(
            **{source: unpack_ids(df) for source, df in tables.items()}
        )

    earlier, later = {}, {}
    jobs = (partial(flag_earlier_rows, source) for source in ORDER_SOURCES)
    for source, df in zip(ORDER_SOURCES, run_concurrently(spark, *jobs)):
        splits = split_on_null(df, "_earlier")
        earlier[source], later[source] = (split.drop("_earlier") for split in splits)
    earlier["customers"], earlier["products"] = run_concurrently(
        spark,
        partial(filter_referenced_rows, "customers", "orders", "customer_id"),
        partial(filter_referenced_rows, "products", "order_items", "product_id"),
    )
    return to_exports(earlier), to_exports(later)


def append_period(
    exports: Exports, warehouse: Warehouse, period: str
) -> DataFrame | None:
    """Append a period's exports to all eight tables and return a load report.

    Existing rows never change, and customers and products already in a table are skipped as known.
    Surrogate ids continue from the stored maximum, and keys are also validated against the stored
    dimensions. Invalid rows are quarantined. An already loaded period is skipped and returns ``None``.
    """
    if any(load.label == period for load in warehouse.current_loads()):
        warehouse.register()
        return None

    existing = warehouse.tables()
    incoming = build_tables(exports)
    known = {}
    for name, max_id in _get_max_surrogate_ids(existing).collect():
        id_col = TABLES[name].surrogate_id
        incoming[name] = incoming[name].withColumn(id_col, col(id_col) + max_id)
    for name, key in _CROSS_PERIOD_ENTITY_KEYS.items():
        existing_keys = existing[name].select(key).distinct()
        known[name] = skew_join(incoming[name], existing_keys, key, "left_semi")
        incoming[name] = skew_join(incoming[name], existing_keys, key, "left_anti")

    valid, quarantined = screen(incoming, stored=existing)
    load = warehouse.load(valid, "append", quarantined, label=period)
    rows_to_count = {
        "rows_known": rows_of(known),
        "rows_set_aside": warehouse.quarantine(load),
    }
    report = with_rows_built(load_report(STAR, warehouse.tables(load), **rows_to_count))
    return report.join(_get_max_surrogate_ids(warehouse.tables()), "table_name", "left")


def diff_against_warehouse(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Return the customers, products and orders that an overwrite from ``exports`` would change.

    Rows are compared as multisets, ignoring surrogate ids. This is a dry run: nothing is written
    to the warehouse.
    """
    rebuilt, _ = screen(build_tables(exports))
    combined = union_by_name(
        tables[name].select(
            lit(name).alias("table_name"),
            packed(entity_key).alias("key_value"),
            array(
                *(packed(c) for c in TABLES[name].data_columns if c != entity_key)
            ).alias("values"),
            lit(tables is rebuilt).alias("is_new"),
        )
        for tables in (warehouse.tables(), rebuilt)
        for name, entity_key in _ENTITY_KEYS.items()
    )
    return (
        combined.groupBy("table_name", "key_value", "values")
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("table_name", "key_value")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            expr("sum(greatest(before - after, 0)) AS rows_removed"),
            expr("sum(greatest(after - before, 0)) AS rows_added"),
        )
        .filter("rows_removed + rows_added > 0")
        .transform(unpack_ids, ["key_value"])
    )


def _get_max_surrogate_ids(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``highest_id`` for each non-empty table with a surrogate id."""
    ids = {
        name: tables[name].selectExpr(f"bigint({table.surrogate_id}) AS id")
        for name, table in TABLES.items()
        if table.surrogate_id
    }
    by_table = union_with_label(ids, "table_name").groupBy("table_name")
    return by_table.agg(F.max("id").alias("highest_id"))
