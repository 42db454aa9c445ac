"""Reference SQL (DuckDB dialect) for queries whose result it can state exactly.

Each ``<query>.sql`` file beside this module computes what the query of the
same name returns, over the landed tables registered as views under their
names. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
