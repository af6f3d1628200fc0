"""Term-count corpora (LIBSVM and dense text) and reader seed lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockline.functions.text import DECIMAL_PATTERN, TERM_PATTERN, control_trim, is_decimal
from flockline.operators.ordering import with_row_index
from flockline.session import intermediate_table
from flockline.sources.lines import apply_error_policy


def parse_term_count_lines(lines: DataFrame) -> DataFrame:
    """Annotate LIBSVM lines ``<label> <i>:<c> ...`` with label, indices, values and reason.

    Blank and ``#`` lines get ``skip = true`` and no reason. Tokens are split at single
    spaces with empty tokens ignored. The reason is the first failing check: ``bad_label``
    (token 0 not decimal), ``bad_term`` (a later token not ``i:c``), ``bad_order`` (an
    index below 1, or indexes not strictly ascending).
    """
    text = control_trim(F.col("value"))
    skip = F.coalesce((text == "") | text.startswith("#"), F.lit(True))
    tokens = F.filter(F.split(text, " ", -1), lambda t: t != "")
    split = lines.select("*", skip.alias("skip"), _computed_once(tokens).alias("tokens"))
    terms = F.filter("tokens", lambda t, i: i > 0)
    entries = F.transform(terms, lambda t: F.struct(
        t.rlike(TERM_PATTERN).alias("ok"),
        F.substring_index(t, ":", 1).try_cast("int").alias("i"),
        F.substring_index(t, ":", -1).try_cast("double").alias("v")))
    read = split.select("*", _computed_once(entries).alias("entries"))
    idx = F.col("entries.i")
    terms_ok = F.forall("entries", lambda e: e["ok"] & e["i"].isNotNull())
    order_ok = F.forall(idx, lambda i: i >= 1) & (idx == F.sort_array(F.array_distinct(idx)))
    label_text = F.get("tokens", 0)
    reason = (
        F.when(F.col("skip"), F.lit(None))
        .when(~F.coalesce(label_text.rlike(DECIMAL_PATTERN), F.lit(False)), F.lit("bad_label"))
        .when(~terms_ok, F.lit("bad_term"))
        .when(~order_ok, F.lit("bad_order"))
    )
    checked = read.select("*", _computed_once(reason).alias("reason"))
    valid = ~F.col("skip") & F.col("reason").isNull()
    return checked.select(
        *lines.columns, "skip", "reason",
        F.when(valid, label_text.try_cast("double")).alias("label"),
        F.when(valid, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(valid, F.col("entries.v")).alias("values"),
    )


def _computed_once(value: Column) -> Column:
    """The same value, which later columns and filters read instead of computing it again."""
    return F.explode(F.array(value))


def read_term_count_documents(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid corpus rows ``label, indices, values`` plus their origin, without ``size``."""
    parsed = apply_error_policy(parse_term_count_lines(lines), "term-count", on_error)
    return parsed.where(~F.col("skip") & F.col("reason").isNull()).select(
        "label", "indices", "values", "file_name", "line_no", "landed_at"
    )


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row, one column ``size``: the largest 1-based term index over all documents."""
    return docs.agg(
        F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0)).cast("int").alias("size")
    )


def read_term_counts(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Sparse count vectors ``label double, size int, indices array<int>, values array<double>``.

    ``indices`` are 0-based; ``size`` is the largest 1-based index over the whole table and
    is the same in every row. Repeated documents repeat; a document without terms has
    empty arrays.
    """
    docs = read_term_count_documents(lines, on_error).select("label", "indices", "values")
    return docs.crossJoin(F.broadcast(corpus_size(docs))).select("label", "size", "indices", "values")


def store_term_counts(lines: DataFrame) -> DataFrame:
    """:func:`read_term_counts` for jobs that read the documents several times: the lines are parsed once."""
    docs = read_term_count_documents(lines).select("label", "indices", "values")
    docs = intermediate_table(docs, "term-counts")
    return docs.crossJoin(F.broadcast(corpus_size(docs))).select("label", "size", "indices", "values")


def term_count_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows for non-blank, non-comment corpus lines that cannot be parsed."""
    parsed = parse_term_count_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("value").alias("raw"), "reason"
    )


def parse_dense_lines(lines: DataFrame) -> DataFrame:
    """Annotate dense lines with their numbers, field count and a ``bad_number`` reason.

    The line is trimmed of U+0000..U+0020 and split at single spaces, so an empty line or a
    double space yields an empty field, which is not a number.
    """
    fields = F.split(control_trim(F.col("value")), " ", -1)
    numeric = F.coalesce(F.forall(fields, lambda x: x.rlike(DECIMAL_PATTERN)), F.lit(False))
    return lines.select(
        "*",
        F.size(fields).alias("width"),
        F.when(numeric, F.transform(fields, lambda x: x.try_cast("double"))).alias("features"),
        F.when(~numeric, F.lit("bad_number")).alias("reason"),
    )


def check_dense_lines(lines: DataFrame) -> DataFrame:
    """Parsed dense lines, with ``bad_width`` for numeric ones whose field count is not the most common."""
    parsed = parse_dense_lines(lines)
    widths = parsed.where(F.col("reason").isNull()).groupBy("width").agg(F.count(F.lit(1)).alias("n"))
    # Most common width; ties go to the smaller width. One row, joined as a broadcast scalar.
    mode = widths.agg(F.max_by("width", F.struct("n", -F.col("width"))).alias("mode_width"))
    return parsed.crossJoin(F.broadcast(mode)).withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("width") != F.col("mode_width"), F.lit("bad_width")),
    )


def read_dense_counts(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Dense documents ``doc_id bigint, features array<double>`` numbered in file order.

    Valid lines are ordered by ``file_name`` (byte order) then ``line_no``; ``doc_id`` is
    the 0-based position in that order across all files, without gaps.
    """
    checked = apply_error_policy(check_dense_lines(lines), "dense", on_error)
    valid = checked.where(F.col("reason").isNull()).select("file_name", "line_no", "features")
    numbered = with_row_index(valid, [F.col("file_name"), F.col("line_no")], "doc_id")
    return numbered.select("doc_id", "features")


def dense_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows for dense lines with a non-number or the wrong field count."""
    checked = check_dense_lines(lines)
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("value").alias("raw"), "reason"
    )


def read_seed_ids(lines: DataFrame, files: list[str] | None = None, with_line_no: bool = False) -> DataFrame:
    """Liked document ids ``file_name string, label double``, one row per seed line.

    Blank and ``#`` lines are skipped, as are lines whose first space-separated token is
    not a decimal number. Repeats stay, and ids unknown to the corpus stay.
    """
    if files is not None:
        lines = lines.where(F.col("file_name").isin(list(files)))
    text = control_trim(F.col("value"))
    first = F.get(F.split(text, " ", -1), 0)
    keep = (text != "") & ~text.startswith("#") & is_decimal(first)
    columns = ["file_name", "line_no"] if with_line_no else ["file_name"]
    return lines.where(F.coalesce(keep, F.lit(False))).select(*columns, first.try_cast("double").alias("label"))
