"""Approximate graph counts against the exact answers."""

import pytest
from pyspark.sql import functions as F

from flockline.operators import approx, graph
from flockline.plans import queries


def test_account_count_within_two_percent(spark, sf001):
    edges = queries._edges(spark, sf001)
    estimate = approx.approx_account_count(edges).first().n_accounts
    exact = graph.account_vertices(edges).count()
    assert estimate == pytest.approx(exact, rel=0.02)


def test_top_followed_matches_exact_counts(spark, sf001):
    edges = queries._edges(spark, sf001)
    got = {r.id: r.followers_estimate for r in approx.top_followed(edges, 100).collect()}
    exact = {r.id: r.followers for r in graph.follower_counts(edges).collect()}
    ranked = sorted(exact, key=lambda i: (-exact[i], i))
    top = set(ranked[:100])
    cut = exact[ranked[99]]
    assert len(got) == 100
    assert ranked[0] in got
    for i, est in got.items():
        assert est == pytest.approx(exact[i], rel=0.05)
        assert i in top or exact[i] == cut
    assert min(got.values()) == cut
    assert sum(1 for i in got if i in top) >= 95 or all(exact[i] >= cut for i in got)


def test_top_followed_on_a_skewed_graph(spark):
    rows = [(s, 1) for s in range(200)] + [(s, 2) for s in range(50)] * 3 + [(s % 7, 3 + s % 11) for s in range(300)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    got = {r.id: r.followers_estimate for r in approx.top_followed(edges, 3).collect()}
    exact = graph.follower_counts(edges).orderBy(F.desc("followers"), "id").limit(3).collect()
    assert got == {r.id: float(r.followers) for r in exact}
