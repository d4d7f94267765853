"""Reference SQL for each query, in the DuckDB dialect.

The statements favour readability over performance, and the tests compare each query's result
against its reference SQL. A statement reads the tables of a data folder through views of the same
name, and may use the CTEs in ``shared``, which are prepended as needed.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return the named query's reference SQL as a self-contained SELECT."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name not in ctes and (definition := _load_shared_cte(name)):
                collect_ctes(definition)
                ctes[name] = f"{name} AS MATERIALIZED (\n{definition})"

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _load_shared_cte(name: str) -> str | None:
    """Load a shared CTE if it exists; ``zones_of_x`` applies the zone lookup to the positions in ``x``."""
    if name.startswith("zones_of_"):
        return _load_shared_cte("zones_of").replace(
            "{points}", name.removeprefix("zones_of_")
        )
    path = _SQL_DIR / "shared" / f"{name}.sql"
    return path.read_text() if path.exists() else None
