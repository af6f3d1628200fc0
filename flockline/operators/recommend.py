"""Document recommendation: seed matching, interest profiles and cosine scoring.

Documents are sparse count vectors ``label, indices, values`` (0-based indices) or dense
mixtures ``label, topic_distribution``. Seeds are ``file_name, label`` rows: one file
per reader. A reader's profile is the element-wise mean of the vectors of the documents
its seed labels match; repeated seeds or repeated documents weigh more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockline.functions.vectors import cosine, dense_dot, dense_norm, sparse_dense_dot, sparse_dot, sparse_norm, sparse_to_dense
from flockline.operators.ordering import top_per_group
from flockline.operators.skew import HotKeySplit, spread_join
from flockline.session import fresh_path
from flockline.sources.sinks import write_parquet


def _token_sum(values):
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda a, x: a + x)


def seed_documents(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every matched (seed row, document row) pair: ``file_name, label, n_terms, n_tokens``."""
    matched = spread_join(seeds, docs, "label")
    return matched.select(
        "file_name", "label",
        F.size("indices").cast("int").alias("n_terms"),
        _token_sum(F.col("values")).alias("n_tokens"),
    )


def seed_label_mean(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``file_name, mean_label, n_matched`` over each file's matched pairs."""
    matched = spread_join(seeds, docs.select("label"), "label")
    return matched.groupBy("file_name").agg(
        F.avg("label").alias("mean_label"), F.count(F.lit(1)).alias("n_matched")
    )


def sparse_profiles(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per-file sparse mean ``file_name, n_matched, size, c_indices, c_values``.

    Matched documents are read once: the first entry of each (or its empty vector) counts it.
    """
    terms = F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))
    entries = spread_join(seeds, docs, "label").select("file_name", "size", F.posexplode_outer(terms).alias("pos", "e"))
    sums = entries.groupBy("file_name", F.col("e.i").alias("i")).agg(
        F.sum("e.v").alias("s"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n"), F.max("size").alias("size"))
    # One entry per distinct term of the file's seed documents: bounded by the vocabulary.
    entry = F.when(F.col("i").isNotNull(), F.struct("i", "s"))
    packed = sums.groupBy("file_name").agg(
        F.sum("n").alias("n_matched"), F.max("size").alias("size"), F.array_sort(F.collect_list(entry)).alias("terms"))
    return packed.select(
        "file_name", "n_matched", "size",
        F.transform("terms", lambda t: t["i"]).alias("c_indices"),
        F.transform("terms", lambda t: t["s"] / F.col("n_matched")).alias("c_values"),
    )


def seed_profiles(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``file_name, n_matched, centroid``: each reader's mean count vector, dense of length size."""
    p = sparse_profiles(docs, seeds)
    return p.select(
        "file_name", "n_matched", sparse_to_dense(F.col("c_indices"), F.col("c_values"), F.col("size")).alias("centroid")
    )


def seed_cohesion(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``file_name, label, cosine`` of every matched seed document against its file's profile."""
    profiles = seed_profiles(docs, seeds)
    matched = spread_join(seeds, docs, "label")
    joined = matched.join(profiles, "file_name")
    dot = sparse_dense_dot(F.col("indices"), F.col("values"), F.col("centroid"))
    return joined.select(
        "file_name", "label", cosine(dot, sparse_norm(F.col("values")), dense_norm(F.col("centroid"))).alias("cosine")
    )


def without_zeros(docs: DataFrame) -> DataFrame:
    """Documents without the zero counts that some lines write out, so that equal vectors are equal rows."""
    pairs = F.zip_with("indices", "values", lambda i, v: F.struct(i.alias("i"), v.alias("v")))
    kept = docs.select("label", F.filter(pairs, lambda x: x["v"] != 0).alias("kept"))
    return kept.select("label", F.col("kept.i").alias("indices"), F.col("kept.v").alias("values"))


def recommend_documents(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Score every unread document against one reader's profile: ``label, cosine``.

    ``seeds`` holds one reader's seed rows. Candidates are the distinct document rows whose
    label is not a seed label; the cosine is null when a norm is zero. No match, no rows.
    The single profile row (one vector of the corpus dimension) is broadcast.
    """
    profile = seed_profiles(docs, seeds).select("centroid", dense_norm(F.col("centroid")).alias("length"))
    seed_labels = seeds.select("label").distinct()
    candidates = without_zeros(docs).distinct().join(seed_labels, "label", "left_anti")
    dot = sparse_dense_dot(F.col("indices"), F.col("values"), F.col("centroid"))
    return candidates.crossJoin(F.broadcast(profile)).select(
        "label", cosine(dot, sparse_norm(F.col("values")), F.col("length")).alias("cosine")
    )


def unseen_documents(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Whole-row set difference: distinct documents minus every document a seed label names."""
    rows = docs.select("label", "indices", "values")
    seen = rows.join(seeds.select("label").distinct(), "label", "left_semi")
    return rows.subtract(seen)


def vector_mean(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Element-wise mean of dense array ``col`` per group ``by``: ``*by, centroid, n``.

    The vectors have no nulls, and those of a group have equal lengths. Each task sends on one
    sum for each group, however many vectors it has.
    """
    vectors = df.select(*by, array_to_vector(F.col(col)).alias("v"))
    means = vectors.groupBy(*by).agg(Summarizer.mean(F.col("v")).alias("mean"), F.count(F.lit(1)).alias("n"))
    return means.select(*by, vector_to_array("mean").alias("centroid"), "n")


def recommend_by_mixture(mixtures: DataFrame, seeds: DataFrame, vector: str = "topic_distribution") -> DataFrame:
    """Dense-vector recommendation for one reader: ``label, cosine``.

    Matched pairs are (mixture row, seed row) with equal labels; the centroid is their
    element-wise mean; candidates are distinct (label, vector) rows whose label is not a
    seed label.
    """
    matched = seeds.join(mixtures, "label").select(F.lit(1).alias("g"), F.col(vector).alias("v"))
    centroid = vector_mean(matched, "v", ["g"]).select("centroid")
    seed_labels = seeds.select("label").distinct()
    candidates = mixtures.select("label", F.col(vector).alias("v")).distinct().join(seed_labels, "label", "left_anti")
    return candidates.crossJoin(F.broadcast(centroid)).select(
        "label",
        cosine(dense_dot(F.col("v"), F.col("centroid")), dense_norm(F.col("v")), dense_norm(F.col("centroid"))).alias("cosine"),
    )


def mixture_profiles(mixtures: DataFrame, seeds: DataFrame, vector: str = "topic_distribution") -> DataFrame:
    """Per reader dense profile ``file_name, n_matched, centroid`` over matched mixtures."""
    matched = seeds.join(mixtures, "label").select("file_name", F.col(vector).alias("v"))
    return vector_mean(matched, "v", ["file_name"]).select("file_name", F.col("n").alias("n_matched"), "centroid")


# ---------------------------------------------------------------------------------------
# Every reader against every document, in blocks.
# ---------------------------------------------------------------------------------------

BLOCK_ENTRIES = 2_000_000  # vector entries of documents, and of profiles, that meet in one task


def joined_ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


class DocumentBlock:
    """The documents of one block by their terms: a reader costs as much as the documents use the reader's terms.

    Each term has its documents in a row, those in which it weighs most first. Memory is a few numbers for each
    vector entry, whatever the vocabulary. Where every document has every term, as in topic mixtures,
    a term's values are one column, which is added without looking up its documents.
    """

    def __init__(self, docs: pd.DataFrame):
        self.labels = docs["label"].to_numpy(dtype=np.float64)
        self.lengths = docs["indices"].map(len).to_numpy(dtype=np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        indices = np.concatenate([np.asarray(x, dtype=np.int64) for x in docs["indices"]])
        self.values = np.concatenate([np.asarray(x, dtype=np.float64) for x in docs["values"]])
        rows = np.repeat(np.arange(len(docs)), self.lengths)
        self.norms = np.sqrt(np.bincount(rows, weights=self.values * self.values, minlength=len(docs)))
        self.terms, self.columns = np.unique(indices, return_inverse=True)
        weights = np.divide(self.values, self.norms[rows], out=np.zeros(len(rows)), where=self.norms[rows] > 0)
        order = np.lexsort((-weights, self.columns))
        self.term_rows, self.term_values, self.term_weights = rows[order], self.values[order], weights[order]
        self.term_lengths = np.bincount(self.columns, minlength=len(self.terms))
        self.term_first = np.cumsum(self.term_lengths) - self.term_lengths
        self.term_order = 3.0 * self.columns[order] + 1 - self.term_weights  # ascends over all lists
        self.full = None
        if len(self.terms) and (self.lengths == len(self.terms)).all():
            self.full = np.zeros((len(self.terms), len(docs)))
            self.full[self.columns, rows] = self.values
        self.room = np.empty_like(rows), np.empty_like(self.values)  # reused, as new memory costs more than the sums

    def profile(self, reader) -> tuple[np.ndarray, np.ndarray, float]:
        """Places and values of a reader's terms that the block has, and the length of the whole profile."""
        indices, values = np.asarray(reader.c_indices, dtype=np.int64), np.asarray(reader.c_values, dtype=np.float64)
        shared = np.isin(indices, self.terms)
        return np.searchsorted(self.terms, indices[shared]), values[shared], np.sqrt((values * values).sum())

    def cosines(self, reader) -> np.ndarray:
        """The reader's cosine with every document (NaN where a norm is zero)."""
        terms, values, length = self.profile(reader)
        scale = self.norms * length
        dots = self._dots(terms, values) if self.full is None else self._full_dots(terms, values)
        return np.divide(dots, scale, out=np.full(len(self.labels), np.nan), where=scale > 0)

    def _full_dots(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        # Column by column, so that equal documents get equal sums wherever they stand.
        dots, products = np.zeros(len(self.labels)), self.room[1][:len(self.labels)]
        for term, value in zip(terms.tolist(), values.tolist()):
            dots += np.multiply(self.full[term], value, out=products)
        return dots

    def _dots(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        lengths = self.term_lengths[terms]
        lists = [slice(a, a + n) for a, n in zip(self.term_first[terms].tolist(), lengths.tolist())]
        rows, products = self.room[0][:lengths.sum()], self.room[1][:lengths.sum()]
        if lists:
            np.concatenate([self.term_rows[x] for x in lists], out=rows)
            np.concatenate([self.term_values[x] for x in lists], out=products)
            products *= np.repeat(values, lengths)
        return np.bincount(rows, weights=products, minlength=len(self.labels))


def per_reader_and_block(docs: DataFrame, profiles: DataFrame, seeds: DataFrame, summarise, schema: str) -> DataFrame:
    """``summarise(reader, block, unread)`` of every reader with every :class:`DocumentBlock`.

    Documents and readers are dealt into blocks of about ``BLOCK_ENTRIES`` vector entries, and
    each pair of blocks meets in one task. A seed row goes only to the block of its reader
    and label, so long seed lists and popular documents are spread. ``unread`` marks the documents
    of the block that the reader has not read. ``summarise`` returns the columns of ``schema`` after
    ``file_name``, as arrays of one length.
    """
    spark = docs.sparkSession
    docs = write_parquet(docs.select("label", "indices", "values"), fresh_path(spark, "candidates"))
    profiles = write_parquet(profiles, fresh_path(spark, "profiles"))
    entries = lambda df, column: df.agg(F.sum(F.size(column))).first()[0] or 0
    reader_blocks = max(1, math.ceil(entries(profiles, "c_indices") / BLOCK_ENTRIES))
    least = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / reader_blocks)  # a pair of blocks for each task
    doc_blocks = max(least, math.ceil(entries(docs, "indices") / BLOCK_ENTRIES))
    doc_block = F.pmod(F.xxhash64(F.col("label") + 0.0), F.lit(doc_blocks)).cast("int")
    reader_block = F.pmod(F.xxhash64("file_name"), F.lit(reader_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt_docs = docs.select("*", doc_block.alias("db"), every(reader_blocks).alias("rb"))
    dealt_readers = profiles.select("*", every(doc_blocks).alias("db"), reader_block.alias("rb")).unionByName(
        seeds.select("file_name", "label").distinct().select("*", doc_block.alias("db"), reader_block.alias("rb")),
        allowMissingColumns=True)
    names = [c.split()[0] for c in schema.split(", ")]

    def meet(docs: pd.DataFrame, readers: pd.DataFrame) -> pd.DataFrame:
        is_seed = readers["label"].notna()
        if docs.empty or is_seed.all():
            return pd.DataFrame(columns=names)
        read = readers[is_seed].groupby("file_name")["label"].agg(list).to_dict()
        block, files, found = DocumentBlock(docs.sort_values("label", ignore_index=True)), [], []
        for reader in readers[~is_seed].itertuples(index=False):
            unread, own = np.ones(len(block.labels), dtype=bool), read.get(reader.file_name, [])
            for first, last in zip(np.searchsorted(block.labels, own, "left"), np.searchsorted(block.labels, own, "right")):
                unread[first:last] = False
            files.append(reader.file_name)
            found.append(summarise(reader, block, unread))
        columns = [np.concatenate(x) for x in zip(*found)]
        files = np.repeat(np.array(files, dtype=object), [len(x[0]) for x in found])
        return pd.DataFrame(dict(zip(names, [files, *columns])))

    return dealt_docs.groupBy("db", "rb").cogroup(dealt_readers.groupBy("db", "rb")).applyInPandas(meet, schema)


def top_cosine_per_reader(docs: DataFrame, profiles: DataFrame, seeds: DataFrame, k: int = 20,
                          tolerance: float = 1e-12) -> DataFrame:
    """Exact ``k`` best unread documents per reader: ``file_name, position, label, cosine``.

    ``docs`` are distinct rows ``label, indices, values``; ``profiles`` are sparse means
    ``file_name, c_indices, c_values``; ``seeds`` are the read ``file_name, label``. Cosines in
    a run whose neighbours differ by at most ``tolerance`` (relative) count as equal and go by
    label; null cosines come last. Each block of documents keeps ``k`` rows per reader.
    """
    def best(reader, block, unread):
        labels, cosines = block.labels[unread], block.cosines(reader)[unread]
        if len(labels) > k:  # only rows near the k-th best and above are sorted
            kth = -np.partition(-cosines, k - 1)[k - 1]
            near = np.isnan(kth) | (cosines >= kth - 1e-9 * abs(kth))
            labels, cosines = labels[near], cosines[near]
        order = np.lexsort((labels, -cosines))  # NaN sorts last
        ranked = cosines[order]
        above, below = ranked[:-1], ranked[1:]
        apart = (above - below > tolerance * np.abs(above)) | (np.isnan(below) & ~np.isnan(above))
        run = np.concatenate([[0], np.cumsum(apart)])[:len(order)]
        order = order[np.lexsort((labels[order], run))][:k]
        return labels[order], cosines[order]

    scored = per_reader_and_block(docs, profiles, seeds, best, "file_name string, label double, cosine double")
    scored = scored.withColumn("cosine", F.nanvl("cosine", F.lit(None).cast("double")))
    scored = write_parquet(scored, fresh_path(docs.sparkSession, "block-scores"))
    by_cosine = [F.desc_nulls_last("cosine"), F.asc("label")]
    # Rows well below the k-th best cosine cannot be in its run.
    kth = top_per_group(scored, ["file_name"], by_cosine, k).groupBy("file_name").agg(
        F.when(F.count("cosine") == k, F.min("cosine")).alias("kth"))
    near = scored.join(kth, "file_name").where(
        F.col("kth").isNull() | (F.col("cosine") >= F.col("kth") - 1e-9 * F.abs("kth")))
    in_order = Window.partitionBy("file_name").orderBy(*by_cosine)
    above = F.lag("cosine").over(in_order)
    apart = above.isNotNull() & (F.col("cosine").isNull() | (above - F.col("cosine") > tolerance * F.abs(above)))
    runs = near.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    top = top_per_group(runs, ["file_name"], [F.asc("run"), F.asc("label")], k)
    return top.select("file_name", F.col("position").cast("int"), "label", "cosine")


def recommend_documents_per_reader(docs: DataFrame, seeds: DataFrame, k: int = 20) -> DataFrame:
    """For every reader, the ``k`` unread documents closest to its profile by term-count cosine."""
    profiles = sparse_profiles(docs, seeds).select("file_name", "c_indices", "c_values")
    return top_cosine_per_reader(without_zeros(docs).distinct(), profiles, seeds, k)


def recommend_by_mixture_per_reader(mixtures: DataFrame, seeds: DataFrame, k: int = 20,
                                    vector: str = "topic_distribution") -> DataFrame:
    """For every reader, the ``k`` unread documents closest by topic-mixture cosine."""
    places = lambda column: F.sequence(F.lit(0), F.size(column) - 1)
    profiles = mixture_profiles(mixtures, seeds, vector).select(
        "file_name", places("centroid").alias("c_indices"), F.col("centroid").alias("c_values"))
    candidates = mixtures.select("label", places(vector).alias("indices"), F.col(vector).alias("values")).distinct()
    return top_cosine_per_reader(candidates, profiles, seeds, k, tolerance=0.0)


def recommend_by_shared_likes(docs: DataFrame, seeds: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents most liked by readers who share a reader's likes: ``file_name, position, label, score``.

    A reader who shares n likes adds n to the score of each of their documents. That is the sum,
    over the reader's own likes, of how many readers like both documents, so readers are never
    compared with each other. Popular documents are spread over several tasks. Ties go to the
    smaller label. Returns a written table.
    """
    spark = docs.sparkSession
    likes = seeds.select("file_name", "label").distinct().join(docs.select("label").distinct(), "label", "left_semi")
    likes = write_parquet(likes.select("file_name", "label"), fresh_path(spark, "likes"))
    other = likes.select("file_name", F.col("label").alias("other"))
    together = likes.join(other, "file_name").where("label != other").groupBy("label", "other").agg(F.count(F.lit(1)).alias("readers"))
    liked_with = HotKeySplit(together, "label")
    scores = liked_with.join(likes.select("file_name", F.col("label").alias("own")), "own").groupBy(
        "file_name", F.col("other").alias("label")).agg(F.sum("readers").alias("score"))
    unread = scores.join(likes, ["file_name", "label"], "left_anti")
    top = top_per_group(unread, ["file_name"], [F.desc("score"), F.asc("label")], k)
    result = write_parquet(top.select("file_name", "position", "label", "score"), fresh_path(spark, "shared-likes"))
    liked_with.release()
    return result


def holdout_positions(docs: DataFrame, seeds: DataFrame, k: int = 20) -> DataFrame:
    """Hides each reader's last liked document and looks where the recommender puts it.

    ``seeds`` are ``file_name, line_no, label``. The hidden label is the last that names a
    document; all its seed rows are taken out, and the others form the profile. Returns
    ``file_name, label, cosine, position, n_candidates, hit`` for readers with a profile left:
    ``position`` is 1 plus the number of unread documents whose cosine is more than 1e-9
    higher (null without a cosine), and ``hit`` says whether it is at most ``k``.
    """
    known = seeds.join(docs.select("label").distinct(), "label", "left_semi")
    hidden = known.groupBy("file_name").agg(F.max(F.struct("line_no", "label"))["label"].alias("hidden"))
    rest = seeds.join(hidden, "file_name").where("label != hidden").select("file_name", "label")
    candidates = without_zeros(docs).distinct()
    profiles = sparse_profiles(docs, rest)
    own = profiles.join(hidden, "file_name").join(candidates, F.col("hidden") == F.col("label"))
    dot = sparse_dot(F.col("indices"), F.col("values"), F.col("c_indices"), F.col("c_values"))
    own = own.groupBy("file_name", "label").agg(
        F.max(cosine(dot, sparse_norm(F.col("values")), sparse_norm(F.col("c_values")))).alias("own"))
    own = write_parquet(own, fresh_path(docs.sparkSession, "hidden-documents"))

    def higher(reader, block, unread):
        above = (block.cosines(reader)[unread] > reader.own + 1e-9).sum()
        return [above], [unread.sum()]

    profiles = profiles.join(own.select("file_name", "own"), "file_name").select("file_name", "c_indices", "c_values", "own")
    counts = per_reader_and_block(candidates, profiles, rest, higher, "file_name string, above long, n long")
    totals = counts.groupBy("file_name").agg(F.sum("above").alias("above"), F.sum("n").alias("n_candidates"))
    position = F.when(F.col("own").isNotNull(), F.col("above") + 1)
    return own.join(totals, "file_name").select(
        "file_name", "label", F.col("own").alias("cosine"), position.alias("position"), "n_candidates",
        F.coalesce(position <= k, F.lit(False)).alias("hit"))


def recommend_embeddings(stored: DataFrame, seed_ids: list[int], id_col: str = "vec_id",
                         vector_col: str = "embedding") -> DataFrame:
    """Score stored embeddings against the mean of the seed embeddings: ``vec_id, cosine``.

    Seed rows are rows with a seed id and a non-null vector without null elements; with
    none, there are no rows. Every other id gets a row; the cosine is null when a norm is
    zero, the vector or an element is null, or the lengths differ.
    """
    vecs = stored.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    is_seed = F.col("vec_id").isin(list(seed_ids))
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())
    seed_rows = vecs.where(is_seed & usable).select(F.lit(1).alias("g"), "v")
    centroid = vector_mean(seed_rows, "v", ["g"]).select("centroid")
    others = vecs.where(~is_seed)
    return others.crossJoin(F.broadcast(centroid)).select(
        "vec_id",
        cosine(dense_dot(F.col("v"), F.col("centroid")), dense_norm(F.col("v")), dense_norm(F.col("centroid"))).alias("cosine"),
    )
