"""Reference SQL for the jobs, in DuckDB's dialect, over the load's tables registered as
views named ``claims``, ``remits``, ``fault_labels``, ``payers``, ``departments``,
``procedure_codes`` and ``reason_codes``.  Each ``<job>.sql`` file beside this module is one
query."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Every job with a reference query, by job name."""
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(HERE.glob("*.sql"))}
