"""Reference SQL defining each query's expected result, for DuckDB over views of the same tables.

``<query>.sql`` is stored next to the query's code and is written for clarity, not speed; the tests
compare each query against it. A first line like ``-- uses: members, payments`` declares
dependencies on other SQL files in the library, which are inlined as common table expressions.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def sql_path(query: Callable) -> Path:
    """Return the path of a query's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def plain_sql(query: Callable) -> str:
    """Return a query's SQL as one self-contained statement."""
    sql = sql_path(query).read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    """Recursively add the files that ``sql`` uses to ``dependencies``, in topological order."""
    if not sql.startswith(USES_DIRECTIVE):
        return
    for name in (
        sql.partition("\n")[0].removeprefix(USES_DIRECTIVE).replace(",", " ").split()
    ):
        if name not in dependencies:
            (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
            body = path.read_text(encoding="utf-8")
            _collect_dependencies(body, dependencies)
            dependencies[name] = body
