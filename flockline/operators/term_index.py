"""Close documents by an inverted index, so that most of the corpus is never scored.

The index holds each term's documents by falling weight, that is by the term's share of their length.
A document near the top of a reader's list has at least one term that weighs much in both, so a
reader looks at the beginning of each term's list only. Documents are indexed in blocks, each in
one task, and what readers find there is not shuffled before it is scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.operators.ordering import top_per_group
from flockline.operators.recommend import DocumentBlock, joined_ranges, per_reader_and_block, sparse_profiles, without_zeros
from flockline.session import fresh_path
from flockline.sources.sinks import write_parquet

#: Documents of each term, and terms of each reader, that give the first estimate of a reader's scores.
CHAMPIONS, FIRST_TERMS = 40, 12
#: A term of a document counts if it alone brings this part of the reader's ``k``-th best first score.
LEAST_PART = 0.05
#: Of the documents that a reader finds in a block, so many times ``k`` are scored in full.
POOL = 20


def _exact(block: DocumentBlock, rows: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Cosines of some documents with a profile of length one."""
    profile = np.zeros(len(block.terms))
    profile[terms] = parts
    entries = joined_ranges(block.first[rows], block.lengths[rows])
    owner = np.repeat(np.arange(len(rows)), block.lengths[rows])
    dots = np.bincount(owner, weights=profile[block.columns[entries]] * block.values[entries], minlength=len(rows))
    return dots / block.norms[rows]


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(-scores, n - 1)[:n] if len(scores) > n else np.arange(len(scores))


def _near(reader, block: DocumentBlock, unread: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels and cosines of about the ``k`` closest unread documents of a block."""
    terms, values, length = block.profile(reader)
    terms, parts = terms[values != 0], values[values != 0] / (length or 1.0)
    open_rows = unread & (block.norms > 0)

    heaviest = terms[np.argsort(-parts, kind="stable")[:FIRST_TERMS]]
    champions = joined_ranges(block.term_first[heaviest], np.minimum(block.term_lengths[heaviest], CHAMPIONS))
    first = np.unique(block.term_rows[champions])
    scores = _exact(block, first[open_rows[first]], terms, parts)
    floor = max(0.0, np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0

    # Each term's list begins three after the last one's, and its weights are between -1 and 1.
    ends = np.searchsorted(block.term_order, 3.0 * terms + 1 - np.minimum(floor * LEAST_PART / np.abs(parts), 1.5), "right")
    lengths = np.maximum(ends - block.term_first[terms], 0)
    found = joined_ranges(block.term_first[terms], lengths)
    so_far = np.bincount(block.term_rows[found], weights=np.repeat(parts, lengths) * block.term_weights[found], minlength=len(unread))
    rows = np.flatnonzero((so_far > 0) & open_rows)
    rows = np.sort(rows[_highest(so_far[rows], POOL * k)])
    cosines = _exact(block, rows, terms, parts)
    order = np.lexsort((block.labels[rows], -cosines))
    _, closest = np.unique(block.labels[rows[order]], return_index=True)  # of several vectors the closest counts
    order = order[np.sort(closest)[:k]]
    return block.labels[rows[order]], cosines[order]


def near_documents(docs: DataFrame, profiles: DataFrame, seeds: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` closest unread documents of every reader: ``file_name, label, cosine``.

    ``docs`` are distinct rows ``label, indices, values``, ``profiles`` are ``file_name, c_indices,
    c_values`` and ``seeds`` the read ``file_name, label``. Cosines are exact, but a close
    document may be missing. Returns a written table.

    In each block of documents, those in which a reader's heaviest terms weigh most are scored first; the
    ``k``-th of them is a floor under the reader's list. A document without any term that brings some
    part of that floor is skipped. The others are ordered by what such terms bring, and the best are
    scored in full. Each block keeps ``k`` rows per reader.
    """
    found = per_reader_and_block(docs, profiles, seeds, lambda *x: _near(*x, k), "file_name string, label double, cosine double")
    top = top_per_group(found, ["file_name"], [F.desc("cosine"), F.asc("label")], k)
    return write_parquet(top.select("file_name", "label", "cosine"), fresh_path(docs.sparkSession, "near-documents"))


def approx_recommend_documents(docs: DataFrame, seeds: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` unread documents closest to each reader's profile: ``file_name, label, cosine``."""
    profiles = sparse_profiles(docs, seeds).select("file_name", "c_indices", "c_values")
    return near_documents(without_zeros(docs).distinct(), profiles, seeds, k)
