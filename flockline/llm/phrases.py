"""Collocations: phrases whose words stand together more often than their parts would suggest.

The corpus is dealt into a few shards. A phrase that is frequent in the whole corpus is frequent
in at least one shard, at a support lowered in proportion. So each shard is mined by hashes of its
phrases, and only what is frequent in some shard is counted by its words, exactly and everywhere.

Shards are mined for words and pairs first. A longer phrase is no more frequent than the pairs in
it, and most of the longer phrases of a text hold a rare pair, so these are never sent or counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockline.llm import arrays
from flockline.llm.storage import written

#: The fewer the shards, the higher their support. Each one is spread over many tasks.
SHARDS = 3
#: Bits of the filter that tells which hashes are frequent in a shard: 16 MB at any size. Where many
#: phrases share a bit, more of them are counted and the result is the same.
FILTER_BITS = 1 << 27
#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20
#: Tasks over which the phrases with one frequent word are spread.
SALTS = 32

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Phrases:
    """The words of a column of texts, and the runs of so many words that lie within one piece."""

    def __init__(self, column: pa.Array):
        data, offsets = arrays.text_bytes(column)
        data = _LOWER[data]
        inside = _WORD[data]
        start, end = arrays.segments(inside, offsets)
        ends = np.concatenate(([0], np.cumsum(end - start)))
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]).dictionary_encode()
        self.words, self.number = coded.dictionary, coded.indices.to_numpy()
        self.text = np.searchsorted(offsets, start, "right") - 1
        self.piece = np.cumsum(_BREAK[data])[start] + self.text if len(start) else start

    def hashes(self, salts: np.ndarray) -> np.ndarray:
        """A hash of each word that texts with different salts do not share."""
        data, offsets = arrays.text_bytes(self.words)
        return arrays.segment_hashes(data, offsets[:-1], offsets[1:])[self.number] + arrays.mixed(salts)[self.text]

    def keys(self, hashes: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
        """Hashes of phrases, all divisible by SHARDS: the remainder is free for the number of a shard."""
        keys = ((arrays.windows(hashes, n)[first] + np.uint64(n)) >> np.uint64(1)).view(np.int64)
        return keys - keys % SHARDS

    def runs(self, n: int) -> np.ndarray:
        """The first words of all phrases of ``n`` words."""
        return np.flatnonzero(self.piece[: max(0, len(self.piece) - n + 1)] == self.piece[n - 1 :])

    def linked(self, hashes: np.ndarray, pairs: np.ndarray, n: int) -> np.ndarray:
        """The first words of the phrases of ``n`` words in which all pairs of neighbours are in the filter ``pairs``."""
        first = self.runs(2)
        kept = np.zeros(len(self.number), bool)
        kept[first] = in_filter(pairs, self.keys(hashes, first, 2))
        first = self.runs(n)
        for k in range(n - 1):
            first = first[kept[first + k]]
        return first

    def counts(self, first: np.ndarray, n: int, lang: pa.Array) -> pa.Table:
        """``lang, phrase, f`` of the phrases of ``n`` words that begin at ``first``, by the languages of their texts.

        They are counted by the numbers of their words, and each different one is spelled once.
        """
        lang = lang.dictionary_encode()
        columns = {"lang": lang.indices.take(pa.array(self.text[first]))} | {f"word{k}": self.number[first + k] for k in range(n)}
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        words = [self.words.take(found[f"word{k}"]) for k in range(n)]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())
        return pa.table({"lang": lang.dictionary.take(found["lang"]), "phrase": phrases, "f": found["count_all"]})


def _prepared(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("salt", F.xxhash64("lang"))


def shard_counts(texts: DataFrame, lengths: range, pairs: Broadcast | None = None) -> DataFrame:
    """``key, n``: phrases of these lengths as each task finds them, with the number of their shard in the key.

    Of phrases longer than two words, those with a pair that is not in the filter ``pairs`` are left out.
    """

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SLICE_BYTES):
                found = Phrases(batch["text"][a:b])
                hashes = found.hashes(batch["salt"][a:b].to_numpy().view(np.uint64))
                first = {n: found.linked(hashes, pairs.value, n) if pairs else found.runs(n) for n in lengths}
                keys, counts = np.unique(np.concatenate([found.keys(hashes, first[n], n) for n in lengths]), return_counts=True)
                yield pa.record_batch({"key": keys + shard, "n": counts})

    return texts.mapInArrow(mined, "key bigint, n bigint")


def shard_candidates(texts: DataFrame, least: int, lengths: range, pairs: Broadcast | None = None) -> DataFrame:
    """``key``: hashes of the phrases of these lengths that are frequent in some shard.

    A phrase that is found ``least`` times is found at least ``least / SHARDS`` times in one of them.
    """
    counts = shard_counts(texts, lengths, pairs).groupBy("key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= -(-least // SHARDS)).select((F.col("key") - F.col("key") % SHARDS).alias("key"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key, in a table of fixed size."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for x in parts.toLocalIterator():
        table[x.part - 1] = np.frombuffer(x.bits, np.uint8)
    return table.ravel()


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % FILTER_BITS
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def frequent_keys(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """A filter of the phrases of up to ``longest`` words that are frequent in some shard."""
    short = key_filter(shard_candidates(texts, least, range(1, min(longest, 2) + 1)))
    if longest < 3:
        return short
    pairs = texts.sparkSession.sparkContext.broadcast(short)
    long = key_filter(shard_candidates(texts, least, range(3, longest + 1), pairs))
    pairs.unpersist()
    return short | long


def phrase_counts(documents: DataFrame, least: int = 10, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of all phrases of up to ``longest`` words found at least ``least`` times, and ``lang, n``, all words.

    Both are written tables.
    """
    texts = _prepared(documents)
    shared = documents.sparkSession.sparkContext.broadcast(frequent_keys(texts, least, longest))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SLICE_BYTES):
                found, lang = Phrases(batch["text"][a:b]), batch["lang"][a:b]
                hashes = found.hashes(batch["salt"][a:b].to_numpy().view(np.uint64))
                for n in range(1, longest + 1):
                    first = found.runs(n)
                    first = first[in_filter(bits, found.keys(hashes, first, n))]
                    yield from found.counts(first, n, lang).to_batches()
                # All words of a language, in a row without a phrase.
                yield pa.record_batch({"lang": lang, "phrase": pa.nulls(b - a, pa.large_string()), "f": np.bincount(found.text, minlength=b - a)})

    counts = written(texts.mapInArrow(counted, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("phrase").isNull() | (F.col("f") >= least)), "phrase-counts")
    return counts.where("phrase is not null"), counts.where("phrase is null").select("lang", F.col("f").alias("n"))


def _words(phrase: Column) -> Column:
    return F.split(phrase, " ")


def _part(first: Column | int, n: Column) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of two words and more, by their weakest cut.

    A cut into two parts, found l and r times, scores floor(1000000 * a * a / (l * r)).
    """
    phrases = counts.withColumn("words", _words(F.col("phrase"))).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    both = F.array(F.struct(F.lit(True).alias("left"), _part(1, F.col("cut")).alias("part")), F.struct(F.lit(False).alias("left"), _part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("part")))
    # A frequent word is part of very many phrases, so they are spread, and the counts of single words repeated.
    single = lambda column: F.instr(column, " ") == 0
    parts = cuts.select("lang", "phrase", "a", "cut", F.inline(both)).withColumn("salt", F.when(single("part"), F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).otherwise(0).cast("int"))
    known = counts.select("lang", F.col("phrase").alias("part"), "f", F.explode(F.sequence(F.lit(0), F.when(single("phrase"), SALTS - 1).otherwise(0))).alias("salt"))
    side = lambda left: F.max(F.when(F.col("left") == left, F.col("f")))
    cuts = parts.join(known, ["lang", "part", "salt"]).groupBy("lang", "phrase", "cut").agg(F.first("a").alias("a"), side(True).alias("l"), side(False).alias("r"))
    score = F.expr("(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "best.a", "best.l", "best.r", "best.score")


def without_fragments(phrases: DataFrame, counts: DataFrame, percent: int = 50) -> DataFrame:
    """Drops phrases that are mostly found inside one longer frequent phrase."""
    longer = counts.withColumn("words", _words(F.col("phrase"))).where(F.size("words") > 2)
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda k: _part(k, n))))
    most = longer.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    return phrases.join(most, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < percent * F.col("a"))).drop("_longer")


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are taken in lower case (A-Z only) and end a piece at punctuation and line ends; no
    phrase goes over one. ``a`` counts a phrase, ``l`` and ``r`` the parts of its weakest cut, and
    ``n`` all words of the language. Null languages count as ``und``, and null texts as empty.
    Repeated rows count each, other columns are left out, and an empty table gives no phrases.
    """
    counts, totals = phrase_counts(documents, least, longest)
    kept = without_fragments(scored(counts), counts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
