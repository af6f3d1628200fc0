"""Loop state is used for its own graph only; near-equal ranks; vectors with written-out zeros."""

import pytest
from pyspark.sql import functions as F
from flockline.operators import graph, recommend
from flockline.operators.ordering import with_tie_value

LOOPS = {
    "pagerank": lambda edges, folder, steps: graph.pagerank(edges, steps, 0.01, state_dir=folder, save_every=2),
    "pagerank_simple": lambda edges, folder, steps: graph.pagerank_simple(edges, steps, 0.15, state_dir=folder, save_every=2),
    "label_propagation": lambda edges, folder, steps: graph.label_propagation(edges, steps, state_dir=folder, save_every=2),
}


@pytest.mark.parametrize("name", LOOPS)
def test_state_belongs_to_its_graph_and_a_stopped_run_goes_on(spark, scratch, name):
    rows = [(1, 2), (2, 3), (3, 1), (3, 2)]
    kind = "string" if name == "pagerank_simple" else "bigint"
    edges = lambda shift: spark.createDataFrame([(a + shift, b + shift) for a, b in rows], "src bigint, dst bigint").select(F.col("src").cast(kind), F.col("dst").cast(kind))
    run = lambda *a: dict(map(tuple, LOOPS[name](*a).collect()))
    run(edges(0), scratch, 2)
    assert run(edges(0), scratch, 4) == pytest.approx(run(edges(0), None, 4))
    assert {str(x) for x in run(edges(10), scratch, 4)} == {"11", "12", "13"}


@pytest.mark.parametrize("merge_small_parts", ["true", "false"])
def test_values_within_the_tolerance_are_one_run(spark, merge_small_parts):
    values = [2.000000000004, 2.0, 1.23456789012501, 1.23456789012499, 0.5, 0.0, None]
    rows = spark.createDataFrame([(i, x) for i in range(30) for x in values if x != 0.5 or i == 0], "id bigint, rank double")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_small_parts)
    found = with_tie_value(rows, "rank").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {x["rank"]: x["tie_value"] for x in found} == {x: x for x in values} | {1.23456789012499: 1.23456789012501}
    assert len(found) == len({(x.id, x["rank"]) for x in found}) == 6 * 30 + 1


def test_top_ranks_take_in_all_near_ties(spark):
    ranks = [(9, 5.0), (8, 1.0), (7, 1.0 - 8e-13), (1, 1.0 - 16e-13), (2, 0.9)]  # each near the one before
    top = graph.top_ranked(spark.createDataFrame(ranks, "id bigint, rank double"), 2)
    assert [(x.position, x.id) for x in top.collect()] == [(1, 9), (2, 1)]
    assert graph.top_ranked(top.where("false").select("id", "rank"), 2).count() == 0


def test_written_out_zeros_do_not_repeat_a_document(spark):
    docs = spark.createDataFrame([(1.0, [0], [1.0], 2), (2.0, [0], [1.0], 2), (2.0, [0, 1], [1.0, 0.0], 2)], "label double, indices array<int>, values array<double>, size int")
    seeds = spark.createDataFrame([("reader", 1.0)], "file_name string, label double")
    assert [tuple(x) for x in recommend.recommend_documents(docs, seeds).collect()] == [(2.0, 1.0)]
