"""Reference implementations of the reports in plain DuckDB SQL, which the tests compare the Spark jobs against.

Each ``<package>/sql/<name>.sql`` holds one ``SELECT`` over the input tables. It may reference other such files as
tables and call the macros below as ``$name(argument)``. The SQL favours readability over scalability.
"""

import re
from functools import cache
from pathlib import Path

# In each macro, @ is the placeholder for the argument.
SQL_MACROS = {
    "email": r"lower(regexp_replace(@, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))",
    "utc": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')"
        " THEN make_timestamp(epoch_us(try_cast(@ AS TIMESTAMPTZ))) END"
    ),
    "money": (
        r"CASE WHEN regexp_full_match(@, '-?\d+\.\d{3}[02468]50*')"
        r" THEN try_cast(regexp_extract(@, '-?\d+\.\d{4}') AS DECIMAL(19, 4))"
        r" WHEN regexp_full_match(@, '-?\d+(\.\d+)?') THEN try_cast(@ AS DECIMAL(19, 4)) END"
    ),
    "pack": r"coalesce(nullif(regexp_extract(@, '-([0-9]+)$', 1), ''), '1')",
    "month": "date_trunc('month', @)::DATE",
    "total": "coalesce(sum(@), 0)",
    "days": "(epoch_us(@) // 86400000000)",
}


def has_portable_sql(name: str) -> bool:
    """Return whether a report has a SQL implementation."""
    return name in _load_statements()


def portable_sql(name: str) -> str:
    """Return a self-contained ``SELECT`` for a report, with its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_expand_macros(_load_statements()[cte_name])})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in tables
        if has_portable_sql(table)
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _expand_macros(statement: str) -> str:
    macro_pattern = r"\$(\w+)\(((?:[^()]|\([^()]*\))*)\)"
    return re.sub(
        macro_pattern,
        lambda match: SQL_MACROS[match[1]].replace("@", f"({match[2]})"),
        statement,
    )
