"""Simple DuckDB SQL reference implementations of the queries, used to verify the Spark jobs.

Each file is one ``SELECT`` over the input tables. An optional first line, ``-- uses: a, b``, lists
other files to include as CTEs. Files in ``shared`` are helpers rather than standalone queries.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Return a query's executable SQL, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            ctes |= _load_with_dependencies(dependency.strip())
    return ctes | {name: sql}
