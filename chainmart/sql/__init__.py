"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the input tables registered as
views under their own names, what the query of the same name returns. The
tests run them in DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
