"""Reference SQL definitions for queries with exact results.

Each definition lives in the ``sql`` directory of its query's package and expresses the expected
result as directly as possible in DuckDB SQL. Tests validate the Spark implementations against them.
"""

from __future__ import annotations

from importlib.resources import files

SHARED_CTES_NAME = "cleaned_records"


def _read(package: str, name: str) -> str:
    return (files("recordflow") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_shared_ctes() -> str:
    """Load the shared CTEs that derive loans, customers and related data from the raw tables."""
    return _read("plans", SHARED_CTES_NAME)


def load_sql_definition(package: str, name: str) -> str:
    """Return the query with shared CTEs prepended. Expects views named after the lending tables."""
    return f"{load_shared_ctes()}SELECT * FROM (\n{_read(package, name)})"
