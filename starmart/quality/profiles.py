"""Pre-load profiling of the exports: nulls, duplicate keys, orphan keys and spelling variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    length,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.keys import key_parts, key_text
from starmart.functions.labels import folded
from starmart.operators.columns import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from starmart.operators.filters import drop_nulls
from starmart.operators.joins import skew_join
from starmart.schemas import EXPORT_COLUMNS, INTEGER, MONEY, POSITION, TEXT, TIME
from starmart.sources.exports import Exports, table_name

BUSINESS_KEYS = {
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
    "products": ["product_id"],
    "reviews": ["review_id", "order_id"],
}

# (child, parent) export pairs per key column. Every child key should exist in the parent.
KEY_RELATIONSHIPS = {
    "order_id": [
        ("order_items", "orders"),
        ("payments", "orders"),
        ("reviews", "orders"),
        ("orders", "order_items"),
        ("orders", "payments"),
        ("orders", "reviews"),
    ],
    "customer_id": [("orders", "customers")],
    "product_id": [("order_items", "products")],
}

# Columns that reports group by, where inconsistent spelling would split a group.
CATEGORICAL_COLUMNS = {
    "customers": ["customer_city", "customer_state"],
    "orders": ["order_status"],
    "payments": ["payment_type"],
    "products": ["product_category_name"],
}

# Unpivot each value into one of three typed columns so all source columns share one shuffle.
_VALUE_COLUMNS = ["text", "number", "time"]
_VALUE_SQL_BY_TYPE = {
    TEXT: "{}, bigint(null), CAST(null AS timestamp_ntz)",
    INTEGER: "null, bigint({}), null",
    MONEY: "null, bigint({} * 100), null",
    TIME: "null, null, {}",
}


def profile_columns(exports: Exports) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per export column."""
    columns = [
        (source, name) for source in EXPORT_COLUMNS for name in EXPORT_COLUMNS[source]
    ]

    def unpivot_export(source: str) -> DataFrame:
        stack_args = [
            f"{columns.index((source, name))}, {_VALUE_SQL_BY_TYPE[data_type].format(name)}"
            for name, data_type in EXPORT_COLUMNS[source].items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, {', '.join(_VALUE_COLUMNS)})"
        return exports[source].selectExpr(stack_expr)

    is_null = isnull("text") & isnull("number") & isnull("time")
    column_stats = (
        union_by_name(map(unpivot_export, EXPORT_COLUMNS))
        .groupBy("column_no", *_VALUE_COLUMNS)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(char_length("text")).alias("max_length"),
        )
    )
    column_lookup = create_literal_df(
        column_stats.sparkSession,
        [
            (index, table_name(source), name)
            for index, (source, name) in enumerate(columns)
        ],
        {"column_no": INTEGER, "table_name": TEXT, "column_name": TEXT},
    )
    profile = column_lookup.join(column_stats, "column_no", "left").drop("column_no")
    return profile.fillna(0, ["row_count", "null_count", "distinct_count"])


def _find_duplicates_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    data_columns = [name for name in df.columns if name != POSITION]
    versions = (
        drop_nulls(df, keys)
        .groupBy(*data_columns)
        .agg(F.min(POSITION).alias("first_pos"), count("*").alias("copies"))
    )
    key_stats = versions.groupBy(*keys).agg(
        F.min("first_pos").alias("first_pos"),
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
    )
    key_value = key_text(key_parts(keys)).alias("key_value")
    return key_stats.filter("row_count > 1").select(
        key_value, "first_pos", "row_count", "versions"
    )


def find_duplicate_keys(exports: Exports) -> DataFrame:
    """Find duplicate business keys. ``versions`` is 1 when the rows are exact duplicates."""
    duplicates = {
        table_name(source): _find_duplicates_by_key(exports[source], keys)
        for source, keys in BUSINESS_KEYS.items()
    }
    return union_with_label(duplicates, "table_name")


def _find_orphans_by_key(exports: Exports, key: str) -> DataFrame:
    """Find orphans in all relationships on ``key``, counting rows per export in one aggregation."""
    sources = sorted(
        {source for relationship in KEY_RELATIONSHIPS[key] for source in relationship}
    )
    keys = union_with_label(
        {name: exports[name].select(key).dropna() for name in sources}, "source"
    )
    counts = keys.groupBy(col(key).alias("key_value")).agg(
        *(count_if(col("source") == name).alias(name) for name in sources)
    )
    relationship_structs = [
        struct(
            lit(table_name(child)).alias("from_table"),
            lit(table_name(parent)).alias("to_table"),
            "key_value",
            when(col(parent) == 0, col(child)).alias("row_count"),
        )
        for child, parent in KEY_RELATIONSHIPS[key]
    ]
    unmatched_keys = counts.filter(least(*sources) == 0)
    return unmatched_keys.select(inline(array(*relationship_structs))).filter(
        col("row_count") > 0
    )


def find_orphan_keys(exports: Exports) -> DataFrame:
    """Find keys present in one export but missing from a related export, with their row counts."""
    return union_by_name(
        _find_orphans_by_key(exports, key) for key in KEY_RELATIONSHIPS
    )


def find_spelling_variants(exports: Exports) -> DataFrame:
    """Find labels differing from a more common one only in case, accents, spacing or Unicode form."""
    labels = {
        table_name(source): exports[source].unpivot(
            [], columns, "column_name", "variant"
        )
        for source, columns in CATEGORICAL_COLUMNS.items()
    }
    spellings = (
        drop_nulls(union_with_label(labels, "table_name"))
        .groupBy("table_name", "column_name", "variant")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", folded("variant"))
    )
    group_keys = ["table_name", "column_name", "folded"]
    most_common_then_shortest = struct("row_count", -length("variant"), "variant")
    canonical_spellings = spellings.groupBy(*group_keys).agg(
        max_by("variant", most_common_then_shortest).alias("usual_spelling")
    )
    variants = skew_join(spellings, canonical_spellings, group_keys).filter(
        "variant != usual_spelling"
    )
    return variants.select(
        "table_name", "column_name", "variant", "usual_spelling", "row_count"
    )
