"""Jobs of the pipeline: staging, loading, the daily transform and reports.

Some reports have a reference statement in standard SQL stored beside their
code as ``<name>.sql``; ``reference_sql`` returns it, for checking a report
against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The stored reference SQL of a report, or None when it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all reports with a stored reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
