"""DuckDB SQL stating the result of queries that SQL can express, one file per query.

Each ``<query>.sql`` reads the stored tables as views named after them.  Tests
compare the Spark query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text for every bundled ``.sql`` file."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
