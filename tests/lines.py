"""Build small line tables in the delivered layout for tests."""

from __future__ import annotations

import datetime as dt

SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"


def line_table(spark, files: dict[str, list[str]], landed: dict[str, dt.datetime] | None = None):
    rows = []
    for name, lines in files.items():
        when = (landed or {}).get(name, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))
        for i, value in enumerate(lines):
            rows.append((name, i, value, when))
    return spark.createDataFrame(rows, SCHEMA)


def edges_table(spark, pairs):
    return line_table(spark, {"follows/f.txt": [f"{a} {b}" for a, b in pairs]})
