"""Reference SQL, in DuckDB's dialect, for the named jobs whose result SQL can state exactly.

Each ``<job name>.sql`` computes what the job of that name in ``agrolake.queries`` returns, from
the input tables registered as views under their table names. The test suite runs both and
compares them; the SQL is a second, independent statement of each job's rules.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
