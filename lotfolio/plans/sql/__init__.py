"""Reference implementations of the queries in plain DuckDB SQL, which give the tests their expected results.

Each file is one ``SELECT`` over the input tables, written for clarity rather than scale. A first line
such as ``-- uses: holdings, closes`` declares dependencies on other files, which it reads as tables.
"""

from collections.abc import Iterator
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> Iterator[str]:
    first_line = _read_sql(name).partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            yield from _resolve_dependencies(dependency.strip())
    yield name
