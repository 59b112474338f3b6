"""DuckDB statements of what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over the landed tables registered as
views under their table names.  Jobs whose result depends on JSON parsing
rules are tested against hand-built inputs instead.
"""

from __future__ import annotations

from importlib import resources


def expected_queries() -> dict[str, str]:
    """Job name -> SQL text for every job with an expected statement."""
    folder = resources.files("climaflow.plans") / "sql"
    return {f.name[: -len(".sql")]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
