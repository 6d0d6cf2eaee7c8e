"""Plain SQL statements of what several queries compute, kept as test oracles.

Each ``NAME.sql`` file states, over the raw tables registered as views under
their own names, the result that the DataFrame job ``NAME`` must return.
They are run by a second engine in the tests, never by the pipelines.
A name in braces stands for the statement of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda m: f"(\n{statement(m[1])})", text)
