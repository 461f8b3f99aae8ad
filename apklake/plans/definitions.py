"""Reference queries for the plans, written in DuckDB SQL against views named after the input tables.

A query can reference the shared CTEs in ``sql/shared`` by name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_plans() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_plan_sql(plan_name: str) -> str:
    return prepend_shared_ctes(
        (_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(query: str) -> str:
    """Return ``query`` as a self-contained statement that includes the shared CTEs it depends on."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }

    def resolve_dependencies(sql: str) -> list[str]:
        names = [
            name
            for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
            if name in shared_ctes
        ]
        return [
            dependency
            for name in names
            for dependency in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(query))
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )
