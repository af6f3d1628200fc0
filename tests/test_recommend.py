"""Document scoring: cosine cases, centroid weighting, set difference, blocked top-k."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flockline.operators import recommend
from flockline.plans import queries


def _mixtures(spark, rows):
    return spark.createDataFrame(rows, "label double, topic_distribution array<double>")


def _seeds(spark, labels, name="r.txt"):
    return spark.createDataFrame([(name, float(x)) for x in labels], "file_name string, label double")


def test_cosine_cases(spark):
    mix = _mixtures(spark, [(1.0, [1.0, 0.0]), (2.0, [0.0, 1.0]), (3.0, [1.0, 1.0]), (4.0, [3.0, 0.0]),
                            (5.0, [1.0, -1.0]), (6.0, [0.0, 0.0])])
    got = {r.label: r.cosine for r in recommend.recommend_by_mixture(mix, _seeds(spark, [1, 2])).collect()}
    assert got[3.0] == pytest.approx(1.0)
    assert got[4.0] == pytest.approx(0.707107, abs=1e-6)
    assert got[5.0] == pytest.approx(0.0, abs=1e-12)
    assert got[6.0] is None
    assert set(got) == {3.0, 4.0, 5.0, 6.0}


def test_repeated_seed_weighs_more(spark):
    mix = _mixtures(spark, [(1.0, [1.0, 0.0]), (2.0, [0.0, 1.0])])
    prof = recommend.mixture_profiles(mix, _seeds(spark, [1, 1, 2])).collect()[0]
    assert list(prof.centroid) == pytest.approx([2 / 3, 1 / 3])
    assert prof.n_matched == 3


def test_no_matching_seed_gives_no_rows(spark):
    mix = _mixtures(spark, [(1.0, [1.0, 0.0])])
    assert recommend.recommend_by_mixture(mix, _seeds(spark, [42])).count() == 0


def _sparse_docs(spark, rows, size=4):
    return spark.createDataFrame([(float(l), size, i, v) for l, i, v in rows],
                                 "label double, size int, indices array<int>, values array<double>")


def test_sparse_profile_and_cohesion(spark):
    docs = _sparse_docs(spark, [(1, [0], [2.0]), (2, [1, 3], [1.0, 1.0]), (3, [], [])])
    seeds = _seeds(spark, [1, 2, 2])
    prof = recommend.seed_profiles(docs, seeds).collect()[0]
    assert list(prof.centroid) == pytest.approx([2 / 3, 2 / 3, 0.0, 2 / 3])
    recs = {r.label: r.cosine for r in recommend.recommend_documents(docs, seeds).collect()}
    assert recs == {3.0: None}
    coh = sorted((r.label, round(r.cosine, 6)) for r in recommend.seed_cohesion(docs, seeds).collect())
    assert coh == [(1.0, round(1 / 3 ** 0.5, 6)), (2.0, round(2 / 6 ** 0.5, 6)), (2.0, round(2 / 6 ** 0.5, 6))]


def test_set_difference_keeps_one_copy(spark):
    docs = _sparse_docs(spark, [(1, [0], [1.0]), (2, [1], [1.0]), (2, [1], [1.0])])
    got = recommend.unseen_documents(docs, _seeds(spark, [1])).collect()
    assert [(r.label, list(r.indices)) for r in got] == [(2.0, [1])]


def test_blocked_top_k_matches_single_reader_scoring(spark, sf001, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_ENTRIES", 5000)  # many blocks of documents and of readers
    docs = queries._docs(spark, sf001).persist()
    seeds = queries._seeds(spark, sf001).persist()
    got = {(r.file_name, r.position): (r.label, r.cosine)
           for r in recommend.recommend_documents_per_reader(docs, seeds).collect()}
    names = sorted({k[0] for k in got})
    assert len(names) == seeds.join(docs, "label").select("file_name").distinct().count()
    for name in names[:4]:
        single = recommend.recommend_documents(docs, seeds.where(F.col("file_name") == name))
        ranked = single.orderBy(F.desc_nulls_last("cosine"), "label").limit(20).collect()
        for pos, row in enumerate(ranked, start=1):
            label, cos = got[(name, pos)]
            assert cos == pytest.approx(row.cosine, abs=1e-9)
            assert label == row.label or cos == pytest.approx(row.cosine, rel=1e-12)


def test_a_reader_reads_only_the_documents_of_its_terms():
    docs = pd.DataFrame({"label": [1.0, 2.0, 3.0, 4.0], "indices": [[0, 5], [5], [], [7]], "values": [[3.0, 4.0], [2.0], [], [1.0]]})
    block = recommend.DocumentBlock(docs)
    block.term_values[block.term_rows == 3] = np.nan  # would show if it were read
    reader = SimpleNamespace(c_indices=[5, 6], c_values=[3.0, 4.0])
    assert block.cosines(reader).tolist() == pytest.approx([0.48, 0.6, np.nan, 0.0], nan_ok=True)


def test_near_equal_cosines_go_by_label(spark):
    # Vectors in one direction: their cosines differ by rounding at most.
    docs = _sparse_docs(spark, [(1, [0, 1], [1.0, 2.0])] + [(50 - i, [0, 1], [0.1 * i, 0.2 * i]) for i in range(1, 40)]
                        + [(60, [0], [1.0]), (61, [], [])])
    rows = recommend.recommend_documents_per_reader(docs, _seeds(spark, [1]), 41).collect()
    assert [r.label for r in sorted(rows, key=lambda r: r.position)] == [*range(11, 50), 60, 61]
    assert [r.cosine for r in rows if r.label == 61] == [None]


def test_hidden_document_position(spark):
    docs = _sparse_docs(spark, [(1, [0], [1.0]), (2, [0, 1], [1.0, 1.0]), (3, [0], [2.0]), (4, [1], [1.0]), (5, [], [])])
    rows = [("a", 0, 1), ("a", 1, 2), ("a", 2, 9), ("b", 0, 2), ("c", 0, 1), ("c", 1, 5), ("d", 0, 2), ("d", 1, 1), ("d", 2, 2)]
    seeds = spark.createDataFrame([(f, n, float(x)) for f, n, x in rows], "file_name string, line_no long, label double")
    got = {r.file_name: tuple(r)[1:] for r in recommend.holdout_positions(docs, seeds, k=1).collect()}
    near = pytest.approx(0.5 ** 0.5)
    assert got == {"a": (2.0, near, 2, 4, False), "c": (5.0, None, None, 4, False), "d": (2.0, near, 2, 4, False)}


def test_full_vectors_are_added_by_columns():
    rows = [[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]] * 50 + [[0.7, 0.2, 0.1]]
    docs = pd.DataFrame({"label": np.arange(101.0), "indices": [[0, 1, 2]] * 101, "values": rows})
    block = recommend.DocumentBlock(docs)
    block.term_values[:] = np.nan  # would show if documents were looked up by term
    profile = np.array([0.2, 0.5, 0.3])
    cosines = block.cosines(SimpleNamespace(c_indices=[0, 1, 2], c_values=profile))
    vectors = np.array(rows)
    assert cosines == pytest.approx(vectors @ profile / np.linalg.norm(vectors, axis=1) / np.linalg.norm(profile))
    assert len(set(cosines[::2])) == 1 and len(set(cosines[1::2])) == 1  # equal documents tie exactly
