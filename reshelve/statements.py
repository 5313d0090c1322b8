"""DuckDB SQL equivalents of the jobs, used to cross-check their results on a second engine.

Each statement is stored in the ``sql`` folder next to its job and reads the delivery's tables by name. A
``-- Uses: a, b`` line declares other statements as dependencies that can be queried as tables. All statements assume
the default site config.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("reshelve.plans") / "sql", files("reshelve.streaming") / "sql")


def _read_sql(name: str) -> str:
    for folder in _SQL_DIRS:
        if (folder / f"{name}.sql").is_file():
            return (folder / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement is named {name}")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- Uses: (.*)$", _read_sql(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for a job's result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {
        file.name.removesuffix(".sql")
        for folder in _SQL_DIRS
        for file in folder.iterdir()
    }
