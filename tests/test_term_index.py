"""Approximate recommendations against the exact ones."""

import random

from flockline.operators import term_index
from flockline.operators.recommend import recommend_documents_per_reader


def test_most_of_the_exact_documents_are_found(spark, monkeypatch):
    # Made-up documents of ten themes; each reader likes some of one theme.
    rng = random.Random(6)
    monkeypatch.setattr(term_index, "POOL", 4)
    docs = []
    for i in range(1000):
        terms = sorted({rng.choice([i % 10 * 20 + int(rng.expovariate(0.2)) % 20, rng.randrange(200)]) for _ in range(15)})
        docs.append((float(i), 200, terms, [float(rng.randrange(1, 6)) for _ in terms]))
    docs += [docs[3], (5000.0, 200, [], []), (5001.0, 200, [4], [0.0])]
    seeds = [(f"reader {r}", float(rng.randrange(100) * 10 + r)) for r in range(9) for _ in range(8)] + [("reader 0", 77777.0), ("no match", 88888.0)]
    docs = spark.createDataFrame(docs, "label double, size int, indices array<int>, values array<double>")
    seeds = spark.createDataFrame(seeds, "file_name string, label double")
    exact = {(x.file_name, x.label): x.cosine for x in recommend_documents_per_reader(docs, seeds, 10).collect()}
    found = {(x.file_name, x.label): x.cosine for x in term_index.approx_recommend_documents(docs, seeds, 10).collect()}
    both = exact.keys() & found.keys()
    assert len(found) == 90 and len(both) >= 0.9 * len(exact)  # 40 of 1000 documents are scored in full for each reader
    assert all(abs(exact[x] - found[x]) < 1e-12 for x in both)
    assert not found.keys() & {(x.file_name, x.label) for x in seeds.collect()}


def test_few_documents_leave_a_block(spark, monkeypatch):
    # Made-up documents that all share a term, so that every reader finds all of them.
    docs = spark.createDataFrame([(float(i), 9, [0, 1 + i % 8], [1.0, 1.0 + i]) for i in range(400)], "label double, size int, indices array<int>, values array<double>")
    seeds = spark.createDataFrame([(f"reader {i}", float(i)) for i in range(5)], "file_name string, label double")
    ranked, plain = [], term_index.top_per_group
    monkeypatch.setattr(term_index, "top_per_group", lambda df, *x: ranked.append(df.count()) or plain(df, *x))
    assert term_index.approx_recommend_documents(docs, seeds, 2).count() == 10
    assert sum(ranked) <= 5 * 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
