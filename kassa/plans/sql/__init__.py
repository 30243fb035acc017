"""Reference SQL, one file per query, stating in plain SQL what a job returns.

The files are written for DuckDB over the raw tables registered as views under
their own names.  Tests run them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference SQL for one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
