"""SQL statements of what the queries return, to check them on another engine.

Each ``sql/*.sql`` file states, in plain SQL over the input tables registered
under their own names, what one query returns. Tests run these statements
on DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_statement(name: str) -> str:
    """The text of ``sql/<name>.sql``, where ``{{other}}`` stands for the
    statement of ``sql/other.sql`` (so shared steps are written once)."""
    text = (SQL_DIR / f"{name}.sql").read_text().rstrip().rstrip(";")
    return _INCLUDE.sub(lambda m: "\n" + sql_statement(m.group(1)) + "\n", text)
