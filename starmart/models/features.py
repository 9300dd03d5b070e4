"""Numeric feature preparation for Spark ML."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, when


def clipped_log1p(column: str) -> Column:
    """Return ln(1 + x) to compress long tails, clipping negative x to 0 and preserving nulls."""
    value = col(column).cast("double")
    return log1p(when(value < 0, 0.0).otherwise(value))


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector that Spark ML expects, filling missing values with 0."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.fillna(0, list(feature_cols)))
