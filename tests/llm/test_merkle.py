"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flockline.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place - place % 2
            run = nodes[first : first + 2]
            path.append(("".join(run[: place - first]), "".join(run[place - first + 1 :])))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [x // 2 for x in places]
    return nodes[0], paths


@pytest.mark.parametrize("step", [2, 10])
def test_roots_and_paths_are_those_of_plain_trees(spark, scratch, step):
    # Made-up rows: languages with 1 to 70 texts, nulls, an odd name and a repeated row.
    groups = {None: 3, "": 1, "en": 70, "fr": 5, "é": 2, "zz": 16}
    rows = [(i, lang, f"text {i}" if i % 5 else None, "name that clashes") for i, lang in enumerate(x for x, n in groups.items() for _ in range(n))]
    rows += [rows[-1], (None, "fr", "no number", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, position string").repartition(7)
    leaves = table.withColumn("node", merkle.leaf(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle.with_proofs(leaves, "lang", ["doc_id"], f"{scratch}/trees", step).withColumn("again", merkle.folded(F.col("node"), F.col("path"))).collect()

    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for name in names:
        nodes = [(x[0] is not None, x[0] or 0, digest(*map(part, x[:3]))) for x in rows if x[1] == name]
        trees.append([x[-1] for x in sorted(nodes)])
    subroots = [grown(x)[0] for x in trees]
    root, above = grown(subroots)
    expected = [
        (name, node, subroot, root, path + rest)
        for name, nodes, subroot, rest in zip(names, trees, subroots, above, strict=True)
        for node, path in zip(nodes, grown(nodes)[1], strict=True)
    ]
    plain = [(x.lang, x.node, x.subroot, x.root, [tuple(s) for s in x.path]) for x in found]
    assert sorted(plain, key=str) == sorted(expected, key=str)
    assert {x.again for x in found} == {root}


def test_a_changed_row_does_not_fit_and_no_rows_give_none(spark, scratch):
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    leaves = table.withColumn("node", merkle.leaf(F.col("doc_id"), F.col("lang")))
    found = merkle.with_proofs(leaves, "lang", ["doc_id"], f"{scratch}/trees")
    changed = merkle.leaf(F.when(F.col("doc_id") == 77, 78).otherwise(F.col("doc_id")), F.col("lang"))
    assert [x.doc_id for x in found.where(merkle.folded(changed, F.col("path")) != F.col("root")).collect()] == [77]
    assert merkle.with_proofs(leaves.where("false"), "lang", ["doc_id"], f"{scratch}/none").count() == 0
