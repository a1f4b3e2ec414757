"""Reference SQL for the queries whose result is fully determined.

Each ``sql/<query>.sql`` states, in plain SQL over the catalogue's tables
(registered as views under their table names), what the Spark job of the
same name returns.  The SQL is written for DuckDB and is used to test the
Spark jobs on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (resources.files("filmlytics.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def queries_with_reference_sql() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("filmlytics.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
