"""Column expressions for null checks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, isnull, when

from starmart.functions.sql_text import identifier


def any_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return expr(" OR ".join(f"{identifier(name)} IS NULL" for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the names of each row's null columns as a sorted, comma-separated string."""
    return concat_ws(",", *(when(isnull(name), name) for name in sorted(columns)))
