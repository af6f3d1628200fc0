"""Plan shape checks: no row-at-a-time Python, no Cartesian products, pruned scans."""
from flockline.operators import graph
from flockline.operators.iterative import StepStore
from flockline.plans import queries
from flockline.sources import corpus, follows
from tests.lines import edges_table, line_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_step_plans_stay_in_the_jvm(spark, monkeypatch):
    edges = follows.read_follows(edges_table(spark, [(1, 2), (2, 1), (3, 1)]))
    links = edges.select(*[edges[x].cast("string").alias(x) for x in ("src", "dst")])
    plans, save = [], StepStore.save
    monkeypatch.setattr(StepStore, "save", lambda self, step, state: plans.append(_plan(state)) or save(self, step, state))
    graph.pagerank(edges, 2, 0.01)
    graph.label_propagation(edges, 2)
    graph.pagerank_simple(links, 2)
    assert len(plans) == 3  # two steps in each
    for plan in plans:
        assert "HashAggregate" in plan and "Join" in plan
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_follow_scan_reads_only_the_value_column(spark, sf001):
    df = queries.read_follows(spark, sf001)
    assert "ReadSchema: struct<value:string>" in df._jdf.queryExecution().executedPlan().toString()


def test_corpus_lines_are_split_once(spark):
    docs = corpus.read_term_count_documents(line_table(spark, {"corpus/d.libsvm": ["1 1:2 3:1", "2 2:x", "3 2:1 1:1", "# note", "4"]}))
    assert docs._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [(x.label, x.indices, x["values"]) for x in docs.collect()] == [(1.0, [0, 2], [2.0, 1.0]), (4.0, [], [])]
