"""DuckDB reference SQL that the tests use to verify query results.

The SQL expects each capture table to be registered as a view of the same name. It is written for
clarity rather than scale, and no job runs it.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _PLANS_DIR.glob("*/*.sql"))


def build_expected_sql(query_name: str) -> str:
    """Build a self-contained SQL statement that computes the expected result of ``query_name``."""
    (path,) = _PLANS_DIR.glob(f"*/{query_name}.sql")
    return prepend_shared_views(path.read_text(encoding="utf-8"))


def prepend_shared_views(select_sql: str) -> str:
    """Prepend the views in ``shared_views.sql`` so that ``select_sql`` can reference them."""
    views_sql = (_PLANS_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{select_sql})"
