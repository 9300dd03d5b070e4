"""Binary encoding that halves the size of natural ids while they are shuffled or staged.

Ids make up most of a row, and Spark's fast codecs do not compress hex digits. An id of 32
lowercase hex digits is therefore packed into 16 bytes. Any other string keeps its original bytes,
plus a trailing zero byte if it is 16 bytes or longer. The encoding is lossless, and packed values
are equal only if the original strings are. It does not preserve sort order.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmart.functions.sql_text import identifier
from starmart.operators.columns import ID_LENGTH

NATURAL_IDS = frozenset(
    {
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "review_id",
        "id_review",
    }
)

_PACKED_ID_BYTES = ID_LENGTH // 2


def packed(column: str) -> Column:
    """Encode a string column as packed binary, preserving nulls."""
    text = f"string({identifier(column)})"
    return expr(
        f"CASE WHEN octet_length({text}) < {_PACKED_ID_BYTES} THEN binary({text}) "
        f"WHEN {text} RLIKE '^[0-9a-f]{{{ID_LENGTH}}}' AND octet_length({text}) = {ID_LENGTH} "
        f"THEN unhex({text}) ELSE concat(binary({text}), X'00') END"
    )


def unpack_id(column: str) -> Column:
    """Decode a ``packed`` column back to its original string."""
    value = identifier(column)
    return expr(
        f"CASE WHEN length({value}) = {_PACKED_ID_BYTES} THEN lower(hex({value})) "
        f"WHEN length({value}) < {_PACKED_ID_BYTES} THEN string({value}) "
        f"ELSE string(substring({value}, 1, length({value}) - 1)) END"
    )


def pack_ids(df: DataFrame, columns: Collection[str] = NATURAL_IDS) -> DataFrame:
    """Pack each of ``columns`` that exists in ``df`` as a string column."""
    exprs = {
        name: packed(name)
        for name, dtype in df.dtypes
        if name in columns and dtype == "string"
    }
    return df.withColumns(exprs) if exprs else df


def unpack_ids(df: DataFrame, columns: Collection[str] = NATURAL_IDS) -> DataFrame:
    """Decode the columns packed by ``pack_ids`` back to strings."""
    exprs = {
        name: unpack_id(name)
        for name, dtype in df.dtypes
        if name in columns and dtype == "binary"
    }
    return df.withColumns(exprs) if exprs else df
