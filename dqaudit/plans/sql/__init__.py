"""Reference SQL (DuckDB dialect) stating what reports, profiles and controls return.

Each ``<job>.sql`` file is the final ``SELECT`` of one job over ``audit_tables.sql`` (raw,
marked, stg), the delivered tables and, for most jobs, the tables that an audit stores:
``prod``, ``log``, ``features`` and, after corrections, ``corrected`` and ``log2``. How those
are cleaned and which rules they fail is tested on hand-built rows instead.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

#: Tables of an audit that the statements read.
STORED_TABLES = ("prod", "log", "features", "corrected", "log2")


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "audit_tables")


def stored_tables(name: str) -> set[str]:
    """The stored tables that the statement of job ``name`` reads."""
    return set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", (_HERE / f"{name}.sql").read_text())) & set(STORED_TABLES)


def reference_sql(name: str) -> str:
    """A full DuckDB statement for job ``name``."""
    return "WITH " + (_HERE / "audit_tables.sql").read_text() + (_HERE / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """The statements that read nothing but delivered tables."""
    return {name: reference_sql(name) for name in reference_names() if not stored_tables(name)}
