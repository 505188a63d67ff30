"""Reference SQL that states what a query returns, for checking the Spark plans.

Each ``sql/<query>.sql`` file is a plain, brute-force DuckDB query over the
input tables registered as views under their own names.  It is
deliberately independent of the Spark implementation (no binning, no
pruning, no windows) so that it can catch mistakes in those rewrites.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
