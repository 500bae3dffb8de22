"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each file reads the raw extracts as views named after the tables. The test
suite runs the file in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` inside it is replaced by other's SQL."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    """Query names with reference SQL (files starting with '_' are shared parts)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
