"""Quoting for Spark SQL identifiers and literals.

Helpers that span many columns build their expressions as SQL strings: one JVM call replaces
dozens, which makes large plans noticeably faster to construct.
"""


def identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
