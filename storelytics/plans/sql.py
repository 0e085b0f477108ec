"""Reference SQL kept beside the jobs as an independent statement of results.

Each ``.sql`` file in this folder states, in plain SQL over the tables named
as they are stored, what one job returns. Tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
