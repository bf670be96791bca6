"""Reference SQL (DuckDB dialect) stating what some jobs return, by brute force.

Each file computes the same result as the job of the same name in
``billforge.plans.jobs`` over views named after the billing tables, with the
default parameters. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
