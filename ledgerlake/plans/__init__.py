"""Complete queries and jobs: retail, documents, hotel, data quality, loading.

Next to the code, ``sql/<query>.sql`` holds reference SQL for many queries:
the same result stated in plain SQL over the raw tables (DuckDB dialect),
used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
