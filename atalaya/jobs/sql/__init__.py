"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

The tests compare each job's result with the SQL file of the same name. A query may select from the
input tables and from the definitions in `views`, which are prepended as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> dict[str, str]:
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def equivalent_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each job, keyed by job name."""
    views = _read_sql_files(_SQL_DIR / "views")
    statements = {}
    for job, sql in _read_sql_files(_SQL_DIR).items():
        ctes = ",\n".join(
            f"{name} AS (\n{view_sql})"
            for name, view_sql in _resolve_view_dependencies(sql, views).items()
        )
        statements[job] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return statements
