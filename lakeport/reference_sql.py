"""Reference SQL kept beside the code of the queries it describes.

Each ``<query>.sql`` file in this package states, in plain SQL over the input
tables registered as views under their table names, what the query of that
name returns.  Tests compare the Spark jobs with these statements run by an
independent engine.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
