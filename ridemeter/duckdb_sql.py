"""DuckDB reference queries that concisely define and validate each job's result.

A job's query is stored at ``sql/<job>.sql`` in the job's package. It runs against views named after the
ride tables and may use the CTEs in ``sources/sql/typed_tables.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_typed_tables(query: str) -> str:
    """Build a complete statement by prepending the typed table and model CTEs to ``query``."""
    typed_table_ctes = (
        files("ridemeter.sources") / "sql" / "typed_tables.sql"
    ).read_text()
    return f"{typed_table_ctes}SELECT * FROM (\n{query}\n)"


def get_duckdb_statement(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it has none (approximate or underspecified results)."""
    path = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_typed_tables(path.read_text()) if path.is_file() else None
