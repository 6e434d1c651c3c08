"""Report SQL for the batch reports.

Each ``sql/<report>.sql`` states a report's result in plain SQL over the
landed tables, registered as views under their table names. The SQL is
written for DuckDB and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def report_sql_names() -> list[str]:
    folder = resources.files("pagepulse.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def report_sql(name: str) -> str:
    return (resources.files("pagepulse.plans") / "sql" / f"{name}.sql").read_text()
