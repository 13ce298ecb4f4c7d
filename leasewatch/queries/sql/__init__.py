"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each file is named after its result and can select from any other file by name. The SQL favors
clarity, does not handle data skew and assumes the default run date.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all queries and intermediate tables defined in SQL."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    deps = [
        dep
        for source in sources
        if source in _load_sql_files()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*deps, name]))
