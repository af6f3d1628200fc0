"""DuckDB SQL stating the results of queries that SQL can express exactly.

Each ``*.sql`` file in ``flockline/plans/sql`` is named after the query it states and
reads the delivery tables as views named after them (``follow_lines``, ``post_lines``, ...).
The test suite runs them with DuckDB and compares them with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
