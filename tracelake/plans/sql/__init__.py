"""Independent DuckDB reference queries that the tests use to verify job results.

The queries are written for clarity, not for scale. They expect one view per input table and the
UTC time zone, and may use the relations defined in ``_shared.sql``.
"""

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    shared_sql = sql_by_name.pop("_shared")
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
