"""Post dumps: ``<post_id>\\t<text>`` lines into ``label double, content string`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.functions.text import control_trim, drop_trailing, is_decimal, strip_cr
from flockline.sources.lines import apply_error_policy


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Annotate each line with its parsed label, content and reject reason (null if valid).

    The line (without one trailing CR) is split at every tab; trailing empty fields are
    dropped. Field 0, trimmed of U+0000..U+0020, must be a decimal number; field 1,
    trimmed, is the content. Later fields are ignored.
    """
    staged = lines.select("*", F.split(drop_trailing(strip_cr(F.col("value")), "\t"), "\t", -1).alias("__f"))
    staged = staged.select(
        "*",
        control_trim(F.get("__f", 0)).alias("__id"),
        F.coalesce(F.size("__f") >= 2, F.lit(False)).alias("__enough"),
    )
    reason = (
        F.when(~F.col("__enough"), F.lit("too_few_fields"))
        .when(~F.coalesce(is_decimal(F.col("__id")), F.lit(False)), F.lit("bad_id"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return staged.select(
        *lines.columns,
        F.when(valid, F.col("__id").try_cast("double")).alias("label"),
        F.when(valid, control_trim(F.get("__f", 1))).alias("content"),
        "reason",
    )


def read_posts(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed posts ``label double, content string``; malformed lines are skipped or fail the job."""
    parsed = apply_error_policy(parse_post_lines(lines), "post", on_error)
    return parsed.where(F.col("reason").isNull()).select("label", "content")


def read_posts_with_origin(lines: DataFrame) -> DataFrame:
    """Valid posts with the file, line and landing time they came from."""
    parsed = parse_post_lines(lines)
    return parsed.where(F.col("reason").isNull()).select(
        "label", "content", "file_name", "line_no", "landed_at"
    )


def post_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows: every line ``read_posts`` skips, with the reason."""
    parsed = parse_post_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("value").alias("raw"), "reason"
    )
