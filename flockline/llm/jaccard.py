"""Documents that share most of their word n-grams, by Jaccard similarity of shingle sets.

Only documents that could be similar meet: at a similarity of three quarters, two sets share
at least one of the rarest quarter of either's shingles. Among documents that share such a
shingle, a tree of signatures finds those whose sets may overlap enough; they form a family.
A second tree compares whole sets within each family, so no link is lost and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockline.llm import arrays
from flockline.llm.signatures import SignatureTree, signature
from flockline.llm.storage import written

WORDS, PERCENT = 5, 75

#: Shingles are counted in this many counters, whatever the size of the corpus.
COUNTERS, SLICES = 1 << 20, 16
#: Texts and signatures that meet in one task at once. Larger groups are compared block by block.
BLOCK, SIGNATURE_BLOCK = 5_000, 50_000
#: Bits of a filter that keeps rows without a match out of a shuffle.
FILTER_BITS = 1 << 24


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a text column, repeated ones too, and the bounds of each text's.

    A text of fewer words is one shingle, and one without words has none.
    """
    texts = arrays.text_bytes(column)
    words = arrays.words(texts)
    hashes = arrays.word_hashes(texts, words, lower=True)
    counts = np.diff(words.bounds)
    found = arrays.windows(np.concatenate((hashes, np.zeros(WORDS - 1, np.uint64))), WORDS)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], counts)
    within = place <= np.repeat(counts, counts) - WORDS
    for text in np.flatnonzero((counts > 0) & (counts < WORDS)).tolist():
        first, n = words.bounds[text], int(counts[text])
        found[first] = arrays.windows(hashes[first : first + n], n)[0] + np.uint64(n)
        within[first] = True
    bounds = np.concatenate(([0], np.cumsum(within)))[words.bounds]
    return found[within], bounds


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of each text of a column."""
    for first, last in arrays.slices(column):
        found, bounds = shingles(column[first:last])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(found[a:b])


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """Counts the shingles of all documents by their hash in a table of fixed size."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for a, b in arrays.slices(batch["text"]):
                found, _ = shingles(batch["text"][a:b])
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = [x.astype("<u4").tobytes() for x in np.split(np.minimum(total, 2**32 - 1), SLICES)]
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, x in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                total[k] = total.get(k, 0) + np.frombuffer(x.as_py(), "<u4").astype(np.int64)
        yield pa.record_batch({"slice": pa.array(list(total), pa.int32()), "counts": pa.array([x.astype("<i8").tobytes() for x in total.values()], pa.binary())})

    schema = "slice int, counts binary"
    parts = documents.select("text").mapInArrow(counted, schema).repartition(SLICES, "slice").mapInArrow(summed, schema).collect()
    counts = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for x in parts:
        counts[x["slice"]] = np.frombuffer(x["counts"], "<i8")
    return counts.ravel()


def profiled(documents: DataFrame) -> DataFrame:
    """Adds to each document n_shingles, a digest and a signature of its set (null if empty), and the keys of its rarest shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(shingle_counts(documents))

    @F.arrow_udf(T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("signature", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))]))
    def profile(column: pa.Array) -> pa.Array:
        sizes, digests, signatures, keys = [], [], [], []
        for tokens in shingle_sets(column):
            n = len(tokens)
            sizes.append(n)
            if not n:
                digests.append(None)
                signatures.append(None)
                keys.append(np.zeros(0, np.int64))
                continue
            digests.append(int(arrays.mixed(arrays.mixed(tokens).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]))
            signatures.append(signature(tokens))
            count = np.minimum(shared.value[(tokens % np.uint64(COUNTERS)).astype(np.int64)], 2**20 - 1).astype(np.uint64)
            ranked = (count << np.uint64(43)) | (tokens >> np.uint64(21))  # rare shingles first, in one order for all documents
            most = n - -(-PERCENT * n // 100) + 1
            keys.append((np.partition(ranked, most - 1)[:most] if most < n else ranked).view(np.int64))
        ends = np.concatenate(([0], np.cumsum([len(x) for x in keys], dtype=np.int64)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)]), pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(signatures, pa.binary()), lists], ["n_shingles", "digest", "signature", "keys"])

    return documents.select("doc_id", profile("text").alias("profile")).select("doc_id", "profile.*")


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): a row of node and root, the smallest node, for each but the roots.

    Every round ties the neighbours of each node to the smallest of them, first the larger
    ones and then the smaller ones, until each node hangs on its root.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(tied.union(lowest).distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def may_be_in(column: str, values: DataFrame) -> Column:
    """Whether a column's value may be in the same column of ``values``.

    The filter has a fixed size. False hits do no harm: a join follows.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    words = values.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits"))
    table = np.zeros(FILTER_BITS // 32, np.int64)
    for x in words.toArrow().to_batches():
        table[x["word"].to_numpy()] = x["bits"].to_numpy()
    shared = values.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def among(places: pa.Array) -> pa.Array:
        places = places.to_numpy()
        return pa.array((shared.value[places >> 5] >> (places & 31)) & 1 == 1)

    return among(place)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the ids; only those that may be are shuffled."""
    may_be = may_be_in("doc_id", ids)
    return documents.where(~may_be).unionByName(documents.where(may_be).join(ids, "doc_id", "left_anti").select(*documents.columns))


def dealt(members: DataFrame, most: int) -> DataFrame:
    """Adds ``first`` and ``second`` to rows of group and digest, so that equal pairs of them are at most twice ``most`` rows.

    A group that is larger is cut into blocks, and every two blocks meet once.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    rows = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("blocks", "block", "other")


def searched(members: DataFrame, whole: bool) -> DataFrame:
    """Edges (a, b) between the digests of each group that a signature tree links.

    With ``whole``, rows have a ``text`` and whole sets are compared. Else they have a
    ``signature`` and ``n_shingles``, and all sets that may be similar are linked.
    """
    place = ["group", "first", "second"]
    used = ["text"] if whole else ["signature", "n_shingles"]

    def edges(digests: list[int], rows: list[tuple]) -> pa.RecordBatch:
        found = np.arange(len(rows))
        if len(rows) > 1 and whole:
            found = SignatureTree([signature(x) for x, in rows], [len(x) for x, in rows], PERCENT, [x for x, in rows]).components()
        elif len(rows) > 1:
            found = SignatureTree([x for x, _ in rows], [n for _, n in rows], PERCENT).components()
        linked = found != np.arange(len(rows))
        digests = np.array(digests, np.int64)
        return pa.record_batch({"a": pa.array(digests[linked]), "b": pa.array(digests[found[linked]])})

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digests, rows = None, [], []
        for batch in batches:
            keys = zip(*[batch[x].to_pylist() for x in place], strict=True)
            values = zip(shingle_sets(batch["text"])) if whole else zip(*[batch[x].to_pylist() for x in used], strict=True)
            for key, digest, row in zip(keys, batch["digest"].to_pylist(), values, strict=True):
                if key != group:
                    if len(rows) > 1:
                        yield edges(digests, rows)
                    group, digests, rows = key, [], []
                digests.append(digest)
                rows.append(row)
        if len(rows) > 1:
            yield edges(digests, rows)

    return members.repartition(*place).sortWithinPartitions(*place, "digest").select(*place, "digest", *used).mapInArrow(groups, "a bigint, b bigint")


def families(sets: DataFrame) -> DataFrame:
    """Documents that may be linked, directly or over others: rows of node and root.

    ``sets`` has digest, n_shingles, signature and keys. Sets meet where they share a key and
    have sizes near enough: each is dealt to its own class of sizes and to the next one. Keys
    that the same sets share are tried once; sums of two independent hashes tell which sets share a key.
    """
    keys = sets.select("digest", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.shiftright("digest", 20)).alias("sum"), F.sum(F.shiftright(F.xxhash64("digest"), 20)).alias("other_sum")).where("n > 1")
    tried = written(shared.groupBy("n", "sum", "other_sum").agg(F.min("key").alias("key")).select("key"), "keys")
    met = keys.where(may_be_in("key", tried)).join(tried, "key").join(sets.select("digest", "n_shingles", "signature"), "digest")
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / np.log(100 / PERCENT) - 1e-9)
    cells = met.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    return connected(searched(dealt(cells.withColumn("group", F.xxhash64("key", "class")), SIGNATURE_BLOCK), whole=False))


def components(documents: DataFrame) -> DataFrame:
    """Returns doc_id, n_shingles and component_id for each row of ``documents``.

    Words are separated by ASCII white space, and A-Z count as lower case. Two documents are
    linked when they share at least 75 % of the distinct five-word shingles that either has.
    ``component_id`` is the smallest ``doc_id`` that links reach. A text of fewer words is one
    shingle; a null text, or one without words, has none and is linked with nothing. Equal
    rows are linked like equal documents, and an empty table gives an empty result.
    """
    profiles = written(profiled(documents), "profiles")
    different = profiles.where("digest is not null").groupBy("digest")
    first_rows = different.agg(F.min("doc_id").alias("doc_id"))
    family = families(different.agg(*[F.first(x).alias(x) for x in ("n_shingles", "signature", "keys")]))

    members = written(first_rows.join(family.union(family.select("root", "root").distinct()).toDF("digest", "group"), "digest"), "members")
    texts = documents.where(may_be_in("doc_id", members)).select("doc_id", "text").dropDuplicates(["doc_id"])
    links = connected(searched(dealt(members, BLOCK).join(texts, "doc_id"), whole=True))

    roots = first_rows.join(links, F.col("digest") == F.col("node"), "left").select("digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    lowest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_digest = roots.join(lowest, "root").select("digest", "component_id")
    return profiles.join(by_digest, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
