"""Reference SQL (DuckDB dialect) stating what each query returns, one ``<query>.sql`` file per query.

The files read the survey tables as views named ``survey_raw``, ``coded_responses``,
``csv_lines`` and ``codebook``; tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
