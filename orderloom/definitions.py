"""Reference SQL definitions for validating the Spark jobs against another engine.

Each package keeps its definitions in its ``sql`` directory, in the DuckDB dialect. They favour clarity over
scalability. A file declares the definitions it reads as tables with a directive such as ``-- uses: clean_rates``.
A directive such as ``-- replaces: clean_rates with merged_rates`` overrides that table throughout its dependencies.
"""

import re
from collections.abc import Container
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES_PATTERN = re.compile(r"^-- replaces: (\w+) with (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [
        package / "sql" for package in files("orderloom").iterdir() if package.is_dir()
    ]
    paths = [
        path for sql_dir in sql_dirs if sql_dir.is_dir() for path in sql_dir.iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _resolve_dependencies(name: str, overrides: Container[str]) -> dict[str, str]:
    """Return the CTEs needed to compute ``name`` in dependency order, stopping at raw tables and ``overrides``."""
    ctes = {}
    for dep in [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
        if dep not in overrides
    ]:
        ctes |= (
            {dep: build_definition_sql(dep)}
            if _REPLACES_PATTERN.search(_load_sql_files()[dep])
            else _resolve_dependencies(dep, overrides)
        )
    return ctes | {name: _load_sql_files()[name]}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes the named result from the raw tables."""
    overrides = {
        table: build_definition_sql(replacement)
        for table, replacement in _REPLACES_PATTERN.findall(_load_sql_files()[name])
    }
    ctes = overrides | _resolve_dependencies(name, overrides)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
