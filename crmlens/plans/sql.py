"""Reference SQL shipped beside the jobs.

Some jobs have a plain-SQL statement of what they return, written over the
raw tables as views named like the tables (``opportunity``, ``forecast``...).
It is kept as ``<name>.sql`` next to the job's module, in DuckDB's dialect, and
serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("crmlens.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("crmlens.plans").iterdir() if p.name.endswith(".sql"))
