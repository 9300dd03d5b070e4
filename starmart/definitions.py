"""Reference SQL definitions of the queries, stored in ``sql`` folders next to their code.

They are written for DuckDB and favour clarity over scale. The tests compare Spark results against
them. Header lines such as ``-- uses: fato_sales, dim_orders`` declare a statement's dependencies.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of ``name`` and its transitive dependencies, in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    statements = {}
    while sql.startswith(_DEPENDENCY_PREFIX):
        dependencies, _, sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
        for dependency in dependencies.split(","):
            statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: sql}


def get_sql_definition(name: str) -> str:
    """Build a self-contained query over the ``shop_`` tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{sql}\n)"
        for cte, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
