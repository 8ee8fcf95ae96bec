"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Some jobs have a DuckDB statement of their result beside their code
(``<job>.sql``); :func:`sql_text` loads it for cross-checking.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """The DuckDB statement stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
