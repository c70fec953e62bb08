"""Reference SQL (DuckDB dialect) stating what each job returns, over views named after
the raw tables. It serves as an independent test of the Spark jobs."""

from __future__ import annotations

from importlib import resources

_PKG = "tickwork.plans"


def _read(name: str) -> str:
    return resources.files(_PKG).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(_PKG).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "schedule_views.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for one job: the shared definitions plus its own SELECT."""
    body = _read(name).strip()
    views = _read("schedule_views").strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + views + sep + body
