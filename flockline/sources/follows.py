"""Follower edge lists: ``<follower> <followee>`` lines into edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.functions.text import ASCII_SPACE_RUN, control_trim, drop_trailing, padded_long, rows_where, strip_cr
from flockline.sources.lines import apply_error_policy


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """Annotate lines with ``src``, ``dst`` (bigint) and a reject reason (null if valid).

    The line (without one trailing CR) is split at every single space, trailing empty
    fields dropped. Fields 0 and 1, each trimmed of U+0000..U+0020, must be base-10
    64-bit integers. So a double space, a leading space or a tab separator invalidate a
    line, while a trailing space does not.
    """
    # Staged projections: the split and the two casts are computed once per row.
    staged = lines.select("*", F.split(drop_trailing(strip_cr(F.col("value")), " "), " ", -1).alias("__f"))
    staged = staged.select(
        "*",
        F.coalesce(F.size("__f") >= 2, F.lit(False)).alias("__enough"),
        padded_long(F.get("__f", 0)).alias("__src"),
        padded_long(F.get("__f", 1)).alias("__dst"),
    )
    reason = (
        F.when(~F.col("__enough"), F.lit("too_few_fields"))
        .when(F.col("__src").isNull() | F.col("__dst").isNull(), F.lit("bad_id"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return staged.select(
        *lines.columns,
        F.when(valid, F.col("__src")).alias("src"),
        F.when(valid, F.col("__dst")).alias("dst"),
        "reason",
    )


def read_follows(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed follow edges ``src bigint, dst bigint, relationship string``.

    One row per valid line: repeated edges and self-follows stay. These rows are the
    multigraph behind every graph job.
    """
    parsed = apply_error_policy(parse_follow_lines(lines), "follow", on_error)
    return rows_where(parsed, F.col("reason").isNull(), F.col("src"), F.col("dst"), F.lit("follow").alias("relationship"))


def read_follows_with_origin(lines: DataFrame) -> DataFrame:
    """Valid edges with their file name and landing time."""
    parsed = parse_follow_lines(lines)
    return rows_where(parsed, F.col("reason").isNull(), *map(F.col, ["src", "dst", "file_name", "landed_at"]))


def follow_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows: every line ``read_follows`` skips, with the reason."""
    parsed = parse_follow_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("value").alias("raw"), "reason"
    )


def read_links(lines: DataFrame) -> DataFrame:
    """String edge pairs ``src, dst`` from lines split at runs of ASCII white space.

    The line is trimmed of U+0000..U+0020 first; the first two tokens are kept as text
    (no numeric parsing), later tokens are ignored, and lines with fewer than two tokens
    are skipped.
    """
    tokens = F.split(control_trim(F.col("value")), ASCII_SPACE_RUN, -1)
    return rows_where(
        lines.select(tokens.alias("tokens")), F.size("tokens") >= 2,
        F.get("tokens", 0).alias("src"), F.get("tokens", 1).alias("dst"))
