"""Quality rules with thresholds that follow each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockline.llm import arrays
from flockline.llm.storage import written

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Base rules: fewest words, and most percent of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: What is compared with the other documents of a language and source: metric, part of the
#: words or characters, and a distance above the median that is never an outlier.
RATIOS = {"symbols": 0.02, "shouting": 0.2, "marks": 0.05, "repeated": 0.25, "duplicate_lines": 0.3}
#: An outlier is over the median by this many times the distance from median to upper quartile.
SPREADS = 6.0
#: A language's threshold is averaged with that of all documents, and a source's with its
#: language's. Each counts as its documents, and the wider one as so many.
WIDER_COUNT = 50
#: The threshold of all documents is over their median by at most this many times the distance in
#: ``RATIOS``. A language or source adds at most that distance to the wider threshold, so a source
#: full of junk cannot set its own.
MOST_DISTANCES = 2

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]
RESULTS = [*METRICS, "base_failed", "kept"]


def repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether a value is found twice or more in its text."""
    keys = arrays.mixed(hashes + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def measured(column: pa.Array) -> dict[str, np.ndarray]:
    """The metrics of each text of a column, by name."""
    texts = arrays.text_bytes(column)
    data, offsets = texts
    rows = np.arange(len(column))
    words = arrays.words(texts)
    n_words = np.diff(words.bounds)
    solid = ~arrays.WHITE[data] & ((data & 0xC0) != 0x80)  # one byte of each character

    hashes = arrays.word_hashes(texts, words)
    text_of = np.repeat(rows, n_words)
    windows = arrays.windows(hashes, WINDOW)
    first = np.flatnonzero(text_of[: len(windows)] == text_of[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    twice = first[repeated(windows[first], text_of[first])]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)

    start, end = arrays.segments(data != 10, offsets)
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[with_word], end[with_word]
    line_of = np.searchsorted(offsets, start, "right") - 1
    lines = arrays.segment_hashes(data, start, end)
    distinct = np.unique(np.stack([line_of.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
    n_lines = np.bincount(line_of, minlength=len(rows))
    return {
        "n_words": n_words,
        "word_chars": arrays.counts(solid, offsets),
        "n_symbols": arrays.counts(np.isin(data, list(SYMBOLS)), offsets),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(rows)),
        "n_repeat_words": arrays.counts(np.cumsum(cover[:-1]) > 0, words.bounds),
        "n_capitals": arrays.counts((data > 64) & (data < 91), offsets),
        "n_marks": arrays.counts((data > 32) & (data < 127) & ~np.isin(data, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")), offsets),
        "n_lines": n_lines,
    }


@F.arrow_udf(T.StructType([T.StructField(x, T.LongType()) for x in METRICS]))
def text_metrics(column: pa.Array) -> pa.Array:
    parts = [measured(column[a:b]) for a, b in arrays.slices(column)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([x[m] for x in parts] or [[]]), pa.int64()) for m in METRICS], METRICS)


def with_metrics(documents: DataFrame) -> DataFrame:
    """Adds the metrics of every whole text and the base rules' verdict; a null text has no words."""
    rows = documents.drop(*RESULTS).withColumn("_metrics", text_metrics(F.col("text"))).select("*", "_metrics.*").drop("_metrics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def ratios() -> dict[str, Column]:
    part = lambda count, whole: F.col(count) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols": part("n_symbols", "word_chars"),
        "shouting": part("n_capitals", "word_chars"),
        "marks": part("n_marks", "word_chars"),
        "repeated": part("n_repeat_words", "n_words"),
        "duplicate_lines": part("n_dup_lines", "n_lines"),
    }


def sketches(metrics: DataFrame) -> DataFrame:
    """A quantile sketch of each ratio by language and source, of documents that pass the base rules.

    The sketches of two deliveries can be merged, so thresholds need not read old documents again.
    """
    return metrics.where(~F.col("base_failed")).groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(x).alias(name) for name, x in ratios().items()])


def thresholds(groups: DataFrame) -> DataFrame:
    """The highest ratio that is no outlier, for each language and source, from their sketches."""
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATIOS]
    by_lang, overall = groups.groupBy("lang").agg(*merged), groups.agg(*merged)
    wide = groups.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang"))).crossJoin(overall.alias("a"))  # one row

    def limit(name: str) -> Column:
        near = F.lit(RATIOS[name])

        def parts(sketch: Column) -> tuple[Column, Column]:
            middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(x)) for x in (0.5, 0.75))
            return middle, F.greatest(SPREADS * (upper - middle), near)

        middle, distance = parts(F.col(f"a.{name}"))
        most = middle + F.least(distance, MOST_DISTANCES * near)
        for sketch in (F.col(f"l.{name}"), F.col(f"g.{name}")):
            (middle, distance), count = parts(sketch), F.kll_sketch_get_n_double(sketch)
            most = F.least((count * (middle + distance) + WIDER_COUNT * most) / (count + WIDER_COUNT), most + near)
        return most

    return wide.select("g.lang", "g.source", *[limit(name).alias(f"most_{name}") for name in RATIOS])


def judged(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``kept``: whether a document passes the base rules and all thresholds of its language and source."""
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[F.col(f"most_{x}").alias(f"_{x}") for x in RATIOS])
    rows = metrics.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    outlier = F.lit(False)
    for name, ratio in ratios().items():
        outlier |= F.coalesce(ratio > F.col(f"_{name}"), F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~outlier).drop(*[x for x in limits.columns])


def judge(documents: DataFrame) -> DataFrame:
    """Adds the metrics, ``base_failed`` and ``kept`` to documents with text, lang and source.

    Null languages and sources are groups of their own. Columns of the result's names are
    replaced, repeated rows are judged each, and an empty table gives an empty result.
    The texts are measured once and written with their metrics; the thresholds read only those.
    """
    metrics = written(with_metrics(documents), "metrics")
    return judged(metrics, thresholds(sketches(metrics)))
