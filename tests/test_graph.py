"""Graph operators on small hand-checked graphs."""

import pytest
from pyspark.sql import functions as F
from flockline.operators import graph
from flockline.sources import follows
from tests.lines import edges_table

# The six-account sample graph: mutual pairs 1-2, 3-7, 6-7 and one-way edges 4->1, 6->3.
SAMPLE = [(1, 2), (2, 1), (4, 1), (3, 7), (7, 3), (6, 7), (7, 6), (6, 3)]


def _edges(spark, pairs):
    return follows.read_follows(edges_table(spark, pairs))


def _ranks(df):
    return {r.id: r.rank for r in df.collect()}


def test_pagerank_simple_sample(spark):
    links = follows.read_links(edges_table(spark, SAMPLE))
    one = _ranks(graph.pagerank_simple(links, 1))
    assert one == pytest.approx({"1": 1.85, "2": 1.0, "3": 1.0, "6": 0.575, "7": 1.425})
    twenty = _ranks(graph.pagerank_simple(links, 20))
    assert twenty == pytest.approx({"1": 1.0, "2": 1.038760, "3": 1.0, "6": 0.701754, "7": 1.298246}, abs=1e-6)


def test_pagerank_sample_not_converged(spark):
    got = _ranks(graph.pagerank(_edges(spark, SAMPLE), 50, 0.01))
    expected = {1: 1.196505, 2: 1.793495, 3: 1.0, 4: 0.01, 6: 0.668896, 7: 1.331104}
    assert got == pytest.approx(expected, abs=1e-6)
    assert sum(got.values()) == pytest.approx(6.0)


def test_label_propagation_sample_parity(spark):
    edges = _edges(spark, SAMPLE)
    nine = {r.id: r.community for r in graph.label_propagation(edges, 9).collect()}
    ten = {r.id: r.community for r in graph.label_propagation(edges, 10).collect()}
    assert nine == {1: 2, 2: 1, 3: 7, 4: 1, 6: 7, 7: 3}
    assert ten == {1: 1, 2: 2, 3: 3, 4: 2, 6: 3, 7: 7}


def test_chain_with_sink(spark):
    links = follows.read_links(edges_table(spark, [(1, 2), (2, 3)]))
    assert _ranks(graph.pagerank_simple(links, 1)) == pytest.approx({"2": 1.0, "3": 1.0})
    assert _ranks(graph.pagerank_simple(links, 2)) == pytest.approx({"3": 1.0})
    assert graph.pagerank_simple(links, 3).count() == 0
    g3 = _ranks(graph.pagerank(_edges(spark, [(1, 2), (2, 3)]), 3, 0.15))
    assert g3 == pytest.approx({1: 0.553250, 2: 1.023513, 3: 1.423237}, abs=1e-6)


def test_repeated_edges(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 1)]
    simple = _ranks(graph.pagerank_simple(follows.read_links(edges_table(spark, pairs)), 1))
    assert simple == pytest.approx({"1": 1.85, "2": 0.575, "3": 0.575})
    multi = _ranks(graph.pagerank(_edges(spark, pairs), 1, 0.15))
    raw = {1: 1.85, 2: 0.15 + 0.85 * 2 / 3, 3: 0.15 + 0.85 / 3}
    total = sum(raw.values())
    assert multi == pytest.approx({k: v * 3 / total for k, v in raw.items()})


def test_self_loop(spark):
    assert _ranks(graph.pagerank(_edges(spark, [(5, 5)]), 50, 0.01)) == pytest.approx({5: 1.0})
    assert _ranks(graph.pagerank_simple(follows.read_links(edges_table(spark, [(5, 5)])), 20)) == pytest.approx({"5": 1.0})
    assert [(r.id, r.community) for r in graph.label_propagation(_edges(spark, [(5, 5)]), 10).collect()] == [(5, 5)]


def test_degree_operators(spark):
    edges = _edges(spark, [(1, 2), (1, 2), (2, 1), (3, 3), (4, 1), (1, 4), (5, 1)])
    assert sorted(tuple(r) for r in graph.mutual_follows(edges).collect()) == [(1, 2), (1, 4)]
    counts = {r.id: (r.followers, r.edge_rows) for r in graph.follower_counts(edges).collect()}
    assert counts == {1: (3, 3), 2: (1, 2), 3: (1, 1), 4: (1, 1)}
    dangling = {r.id: (r.has_out, r.has_in) for r in graph.dangling_accounts(edges).collect()}
    assert dangling == {5: (True, False)}
    adj = {r.src: (list(r.neighbors), r.out_degree) for r in graph.follow_adjacency(edges).collect()}
    assert adj[1] == ([2, 4], 2)


def test_resume_gives_the_same_ranks(spark, scratch):
    edges = _edges(spark, SAMPLE + [(8, 1), (2, 8)])
    fresh = _ranks(graph.pagerank(edges, 50, 0.01))
    state = f"{scratch}/pagerank"
    graph.pagerank(edges, 20, 0.01, state_dir=state).collect()  # a run stopped after 20 steps
    resumed = _ranks(graph.pagerank(edges, 50, 0.01, state_dir=state))
    assert resumed == pytest.approx(fresh, rel=1e-12)


def test_label_propagation_ignores_partitioning(spark):
    pairs = [(a, (a * 7 + 3) % 40) for a in range(40)] + [(a, 0) for a in range(0, 40, 3)]
    edges = _edges(spark, pairs)
    one = {r.id: r.community for r in graph.label_propagation(edges.repartition(1), 10).collect()}
    many = {r.id: r.community for r in graph.label_propagation(edges.repartition(7), 10).collect()}
    assert one == many


def test_top_ranked_and_rank_order_positions(spark):
    ranks = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 5.0), ("d", 1.0)], "id string, rank double")
    assert [(r.position, r.id) for r in graph.top_ranked(ranks, 3).collect()] == [(1, "c"), (2, "a"), (3, "b")]
    ordered = graph.rank_order(ranks.withColumn("id", F.col("id")))
    assert [(r.position, r.id) for r in ordered.orderBy("position").collect()] == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_growth_counts_a_pair_on_its_first_day(spark):
    rows = [(1, 9, "2026-10-01 23:59:59"), (1, 9, "2026-10-05 00:00:00"), (2, 9, "2026-10-02 00:00:00"),
            (3, 9, None), (9, 9, "2026-10-02 12:00:00"), (1, 2, None)]
    sightings = spark.createDataFrame(rows, "src long, dst long, t string").selectExpr("src", "dst", "to_timestamp(t) AS landed_at")
    got = sorted((r.id, str(r.day), r.new_followers, r.followers_so_far) for r in graph.follower_growth(sightings).collect())
    assert got == [(2, "None", 1, 1), (9, "2026-10-01", 1, 2), (9, "2026-10-02", 2, 4), (9, "None", 1, 1)]


def test_followee_suggestions_equal_plain_python(spark):
    pairs = [(a, b) for a in range(60) for b in range(60) if (a * 7 + b * 11) % 13 == 0 or b == 3]
    edges = spark.createDataFrame(pairs + pairs[:50], "src long, dst long")
    follows = {a: {y for x, y in pairs if x == a and y != a} for a in range(60)}
    expected = set()
    for user, followed in follows.items():
        via = {c: sum(c in follows[f] for f in followed) for c in range(60) if c != user and c not in followed}
        best = sorted((-n, c) for c, n in via.items() if n)[:10]
        expected |= {(user, i, c, -n) for i, (n, c) in enumerate(best, 1)}
    assert {tuple(r) for r in graph.followee_suggestions(edges).collect()} == expected
