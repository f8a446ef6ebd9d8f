"""Reference SQL of the reports, for DuckDB over the same tables.

Each ``<name>.sql`` file beside the report code states what the report
returns, written independently of the Spark plan; tests run both and
compare. Reports that read the current enrollment table refer to a
relation ``current_enrollments``, defined by ``current_enrollments.sql``.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def with_current(body: str, as_of: str | None = None) -> str:
    """Prefix a query with the current-enrollment relation."""
    cur = read_sql("campus.operators", "current_enrollments")
    if as_of is not None:
        cur = cur.replace("FROM enrollments e",
                          f"FROM (SELECT * FROM enrollments WHERE recorded_at <= TIMESTAMP '{as_of}') e")
    return f"WITH current_enrollments AS (\n{cur}\n)\nSELECT * FROM (\n{body}\n) report"


def report_sql(package: str, name: str) -> str:
    return with_current(read_sql(package, name))
