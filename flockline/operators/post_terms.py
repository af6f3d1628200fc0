"""Terms of posts: Latin words and pairs of Chinese characters, counted for topic models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockline.operators.ordering import with_row_index

LINK = r"(?i)https?://[\x21-\x7E]*"
WORD = "[A-Za-z]+"
CHARACTER_PAIR = "(?=([一-鿿]{2}))"  # looks ahead, so that pairs overlap


def counted_posts(posts: DataFrame) -> DataFrame:
    """``label, terms`` of ``label, content`` posts: each post with a list of its different ``term, occurrences``.

    Links are taken out first. Words are lower-cased. Each label has one post, whose terms are
    counted on their own, so a task never holds the terms of many posts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, pair = re.compile(WORD), re.compile(CHARACTER_PAIR)
        for batch in batches:
            ends, terms, occurrences = [0], [], []
            for text in batch.column("text").to_pylist():
                found = Counter([w.lower() for w in word.findall(text or "")] + pair.findall(text or ""))
                terms += found.keys()
                occurrences += found.values()
                ends.append(len(terms))
            entries = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(occurrences, pa.int64())], ["term", "occurrences"])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(ends, entries)], ["label", "terms"])

    text = F.regexp_replace("content", LINK, " ")
    return posts.select("label", text.alias("text")).mapInArrow(count, "label double, terms array<struct<term string, occurrences bigint>>")


def post_terms(posts: DataFrame) -> DataFrame:
    """``label, term, occurrences`` of posts, counted already or not; one row with a null term if there is none."""
    counted = posts if "terms" in posts.columns else counted_posts(posts)
    return counted.select("label", F.inline_outer("terms")).withColumn("occurrences", F.coalesce("occurrences", F.lit(0)))


def vocabulary(terms: DataFrame, per_thousand: int = 1) -> DataFrame:
    """``term, number`` (from 1, in order) of the terms in at least ``per_thousand`` of 1000 posts.

    It has at most ``1000 / per_thousand`` times as many terms as a post has on average.
    """
    total = terms.agg(F.count_distinct("label").alias("total"))
    posts = terms.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    frequent = posts.crossJoin(F.broadcast(total)).where(F.col("posts") * 1000 >= F.col("total") * per_thousand)
    return with_row_index(frequent.select("term"), ["term"], "place").select("term", (F.col("place") + 1).alias("number"))


def plain_number(number: Column) -> Column:
    """A double as decimal text without an exponent, which reads back as the same double."""
    fraction = F.rtrim(F.format_string("%.340f", number), F.lit("0"))
    return F.when(number == F.rint(number), F.format_string("%.0f", number)).otherwise(fraction)


def corpus_lines(counted: DataFrame, numbers: DataFrame) -> DataFrame:
    """One LIBSVM line ``value`` per counted post: its label, then ``number:occurrences`` of its vocabulary terms.

    The vocabulary is broadcast, so each line is made where its post is, and lines keep the order of the posts.
    """
    vocabulary = counted.sparkSession.sparkContext.broadcast(numbers.select("term", "number").toArrow().combine_chunks())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = (vocabulary.value[x].combine_chunks() for x in ("term", "number"))
        for batch in batches:
            posts = batch.column("terms")
            entries = posts.flatten()
            found = pa.table({
                "post": pc.list_parent_indices(posts), "occurrences": entries.field("occurrences"),
                "number": number.take(pc.index_in(entries.field("term"), value_set=known))})
            found = found.filter(pc.is_valid(found["number"])).sort_by([("post", "ascending"), ("number", "ascending")])
            counts = pc.binary_join_element_wise(found["number"].cast("string"), found["occurrences"].cast("string"), ":")
            ends = np.searchsorted(found["post"].to_numpy(), np.arange(len(posts) + 1)).astype(np.int32)
            lines = pc.binary_join(pa.ListArray.from_arrays(ends, counts.combine_chunks()), " ")
            yield pa.RecordBatch.from_arrays([batch.column("label"), lines], ["label", "counts"])

    lines = counted.select("label", "terms").mapInArrow(write, "label double, counts string")
    return lines.select(F.rtrim(F.concat_ws(" ", plain_number(F.col("label")), "counts")).alias("value"))
