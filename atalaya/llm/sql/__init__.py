"""Reference implementations of selected corpus jobs in plain DuckDB SQL, not optimized for scale."""

from pathlib import Path


def equivalent_sql() -> dict[str, str]:
    """Return the reference SQL statements, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }
