"""Expected-result SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the input tables as views named after them and is
used by the tests to check the Spark implementation of that query.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name → expected-result SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
