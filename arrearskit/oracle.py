"""Reference statements (DuckDB) for checking the jobs; see ``plans.duckdb_sql``."""

from __future__ import annotations

from arrearskit.plans.duckdb_sql import reference_queries


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB statement over the input tables registered as views."""
    return reference_queries()
