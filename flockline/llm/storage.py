"""Places for what a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flockline.session import intermediate_table


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the checkpoint folder: computed once, and safe from lost executors.

    It may hold plain secrets, and is deleted when the session's process ends.
    """
    return intermediate_table(rows, name)
