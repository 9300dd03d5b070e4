"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from starmart.operators.columns import with_columns_evaluated_once
from starmart.operators.joins import size_aware_join

# In Java regexes, whitespace is the space character and 0x09 to 0x0D.
WORD_PATTERN = r"\S++"

# Estimated size of one ``content_key`` in a broadcast table.
_KEY_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def content_key(*extra_cols: str) -> Column:
    """Build a non-null join key from the document id, text and ``extra_cols``.

    The key lets results be joined back to their rows even when ids are null or duplicated.
    """
    digest = xxhash64(
        text_or_empty(),
        *extra_cols,
        *(isnull(name) for name in ("doc_id", *extra_cols))
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return struct(doc_id.alias("id"), digest.alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column name in ``df`` ends with it."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep documents whose ``content_key`` is (left_semi) or is not (left_anti) in ``keys``.

    The keys are counted first. If they are few enough to broadcast, no text is shuffled.
    """
    key = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key, content_key())
    return size_aware_join(
        keyed_df, keys.toDF(key), key, keys.count() * _KEY_BYTES, how
    ).drop(key)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if present, update ``n_chars`` where the text changed."""
    temp_col = unique_column_name(docs, "new_text")
    updated_df = with_columns_evaluated_once(docs, {temp_col: text})
    if "n_chars" in docs.columns:
        length = when(col(temp_col) != col("text"), F.length(temp_col)).otherwise(
            col("n_chars")
        )
        updated_df = updated_df.withColumn(
            "n_chars", length.cast(docs.schema["n_chars"].dataType)
        )
    return updated_df.withColumn("text", col(temp_col)).drop(temp_col)
