"""Language of texts, by comparing the ranks of their letter n-grams with those of each language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockline.llm import arrays

#: N-grams of one to so many letters, at most three; the edge of a word counts as a letter.
LONGEST = 3
#: So many n-grams make a profile, and one that a profile lacks is out of place by as many ranks.
RANKS = 400
#: Documents of each language that its profile is made of at most.
MOST_TRAINING = 2_000
#: What texts without a letter get.
UNDETERMINED = "und"

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20
_EDGE = "\x01"


class Profiles(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # those of all languages, sorted
    ranks: np.ndarray  # one row for each language: the rank of each n-gram, or RANKS


class Grams(NamedTuple):
    """How often each text of a column has each of its n-grams."""

    text: np.ndarray
    gram: np.ndarray
    count: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def grams(column: pa.Array) -> Grams:
    """Counts the n-grams of texts in lower case; whatever is no letter ends a word."""
    texts = pc.utf8_lower(column.cast(pa.large_string()).fill_null("")).to_pylist()
    points = np.frombuffer(_EDGE.join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    number = np.append(np.repeat(np.arange(len(texts)), [len(x) + 1 for x in texts]), 0).astype(np.uint64)
    solid = letters()[points]
    kept = solid | np.concatenate(([True], solid[:-1]))  # one edge between two words
    number, solid = number[kept], solid[kept]
    points = np.where(solid, points[kept], ord(_EDGE)).astype(np.uint64)

    found = []
    keys = np.zeros(len(points), np.uint64)
    for n in range(1, LONGEST + 1):
        keys = (keys[: len(points) - n + 1] << np.uint64(21)) | points[n - 1 :]
        inner = solid.copy() if n == 1 else np.ones(len(keys), bool)
        for k in range(1, n - 1):
            inner &= solid[k : k + len(keys)]
        text = number if n == 1 else np.where(solid[: len(keys)], number[: len(keys)], number[1 : len(keys) + 1])
        found.append((text[inner] << np.uint64(40)) | (arrays.mixed(keys[inner]) >> np.uint64(24)))
    both = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))) if len(both) else np.zeros(0, np.int64)
    return Grams((both[first] >> np.uint64(40)).astype(np.int64), (both[first] & np.uint64(2**40 - 1)).astype(np.int64), np.diff(np.append(first, len(both))))


def ranks(found: Grams) -> np.ndarray:
    """How many n-grams of its text are more frequent than each one."""
    keys = (found.text << 32) | (2**32 - 1 - found.count)
    in_order = np.sort(keys)
    return np.searchsorted(in_order, keys) - np.searchsorted(in_order, found.text << 32)


def distances(found: Grams, profiles: Profiles, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the frequent n-grams of each text are out of place in each language, and how many they are."""
    rank = ranks(found)
    frequent = rank < RANKS
    text, gram, rank = found.text[frequent], found.gram[frequent], rank[frequent]
    place = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
    known = profiles.grams[place] == gram
    moved = [np.where(known, np.abs(rank - x[place]), RANKS) for x in profiles.ranks]
    return np.stack([np.bincount(text, x, texts) for x in moved]), np.bincount(text, minlength=texts)


def learn(labelled: DataFrame, most: int = MOST_TRAINING) -> Profiles:
    """Makes a profile of each language from rows of doc_id, text and lang.

    At most so many documents of each language are read, those with the lowest hashes of their
    ids. Rows without a language and texts without a letter teach nothing.
    """
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.where("lang is not null").select("doc_id", "lang").withColumn("_place", F.row_number().over(lowest)).where(F.col("_place") <= most)
    sample = labelled.select("doc_id", "text").join(ids.select("doc_id", "lang").distinct(), "doc_id").select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SLICE_BYTES):
                found = grams(batch["text"][a:b])
                rows = pa.table({"lang": batch["lang"][a:b].take(pa.array(found.text)), "gram": found.gram, "n": found.count})
                yield from rows.group_by(["lang", "gram"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "gram", "n"]).to_batches()

    counts = sample.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= RANKS).collect()  # one profile for each language
    languages = sorted({x.lang for x in rows})
    known = np.unique(np.array([x.gram for x in rows], np.int64))
    table = np.full((len(languages), len(known)), RANKS)
    for x in rows:
        table[languages.index(x.lang), np.searchsorted(known, x.gram)] = x["rank"] - 1
    return Profiles(languages, known, table)


def identify(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Adds ``lang_pred``, the nearest language of each whole ``text``, and ``score``, from 0 (nothing in common) to 1.

    Ties go to the language that comes first by name. Null texts and those without a letter get
    ``und`` and 0, and so does every text if no language was learned. Columns of the result's
    names are replaced, repeated rows are judged each, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(profiles))
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def nearest(column: pa.Array) -> pa.Array:
        profiles = Profiles(*shared.value)
        names = pa.array([*profiles.languages, UNDETERMINED], pa.string())
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for a, b in arrays.slices(column, SLICE_BYTES) if profiles.languages else []:
            far, used = distances(grams(column[a:b]), profiles, b - a)
            best.append(np.where(used > 0, far.argmin(0), len(names) - 1))
            scores.append(np.where(used > 0, 1 - far.min(0) / (RANKS * np.maximum(used, 1)), 0.0))
        found, score = np.concatenate(best), np.concatenate(scores)
        if not profiles.languages:
            found, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        return pa.StructArray.from_arrays([names.take(pa.array(found)), pa.array(score, pa.float64())], ["lang_pred", "score"])

    return documents.drop("lang_pred", "score").withColumn("_found", nearest("text")).select("*", "_found.*").drop("_found")
