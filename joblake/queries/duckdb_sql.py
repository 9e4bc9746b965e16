"""DuckDB SQL reference implementations of the queries, used by the tests to verify the Spark results.

Each file in `sql/` is a single SELECT that can reference input tables and other SQL files by name, like views.
Shared expressions are defined as macros and invoked as `$macro(column)`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

_IS_NUMBER_SQL = (
    r"regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_WHITESPACE_PATTERN = r"[\p{Z}\t\n\x0b\f\r\x85]"

# '@' is the column placeholder. Macros expand in order, so each may only reference those defined after it.
SQL_MACROS = {
    "salary": "(CASE WHEN $dollars(@) > 1000000 THEN $dollars(@) / 25000 ELSE $dollars(@) END)",
    "dollars": "(coalesce($amount(@), 0) / CASE WHEN upper(salary_currency) = 'VND' THEN 25000 ELSE 1 END)",
    "amount": f"(CASE WHEN {_IS_NUMBER_SQL} AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END)",
    "id": (
        f"(CASE WHEN {_IS_NUMBER_SQL} AND try_cast(@ AS DECIMAL(38, 18)) % 1 = 0"
        " THEN try_cast(try_cast(@ AS DECIMAL(38, 18)) AS BIGINT) END)"
    ),
    "integer": "(CASE WHEN regexp_full_match($trim(@), '[+-]?[0-9]+') THEN try_cast($trim(@) AS BIGINT) END)",
    "trim": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "words": r"lower(trim(regexp_replace($untagged(@), '[^\pL\pN_]+', ' ', 'g')))",
    "untagged": "regexp_replace(coalesce(@, ''), '<[^>]+>', ' ', 'g')",
    "date": "(CASE WHEN regexp_full_match(@, '[0-9]{8}') AND @ > '0001' THEN try_strptime(@, '%Y%m%d')::DATE END)",
    "iso_key": (
        "(CASE WHEN regexp_full_match(split_part(@, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND @ > '0001'"
        " THEN strftime(try_cast(split_part(@, 'T', 1) AS DATE), '%Y%m%d')::INTEGER END)"
    ),
}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add the SQL for a query and its dependencies to `resolved`, in topological order."""
    sql = _read_sql(name)
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency not in resolved and has_sql(dependency):
            _collect_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved


def sql_for(name: str) -> str:
    """Build a self-contained SQL statement for a query. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    for macro, body in SQL_MACROS.items():
        statement = re.sub(
            rf"\${macro}\(([\w.]+)\)",
            lambda match, body=body: body.replace("@", match[1]),
            statement,
        )
    return statement
