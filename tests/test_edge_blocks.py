"""Steps over many small edge blocks against plain Python."""

import collections

import pytest
from pyspark.sql import functions as F

from flockline.operators.edge_blocks import EdgeBlocks

# Made-up edges in both directions; account 3 has more of them than fit in a block.
PAIRS = sorted({e for a in range(90) for b in (3, (a * 7 + 5) % 90) for e in ((a, b), (b, a))})


@pytest.fixture(scope="module")
def blocks(spark):
    edges = spark.createDataFrame([(a, b, 1.0 + (a + b) % 3) for a, b in PAIRS], "src long, dst long, share double")
    found = EdgeBlocks(edges, block_edges=40)
    yield found
    found.release()


def test_popular_accounts_fill_several_blocks(blocks):
    assert blocks.parts > 3 and max(blocks.blocks_of) > 1


def test_amounts_reach_all_receivers(spark, blocks):
    start = spark.range(92).select("id", F.col("id").cast("double").alias("x"))  # two accounts have no edge
    after = blocks.pass_on(blocks.state(start), lambda x: x[0], lambda x, received: [x[0] + received])
    expected = {a: float(a) for a in range(92)}
    for a, b in PAIRS:
        expected[b] += a * (1.0 + (a + b) % 3)
    assert {r.id: r.x for r in blocks.rows(after, "x double").collect()} == pytest.approx(expected)


def test_votes_equal_plain_python(spark, blocks):
    labels = {a: a % 11 - 5 for a in range(90)}
    state = blocks.state(spark.createDataFrame([*labels.items()], "id long, label long"))
    for _ in range(2):
        state, votes = blocks.vote(state), collections.defaultdict(collections.Counter)
        for a, b in PAIRS:
            votes[b][labels[a]] += 1 + (a + b) % 3
        labels = {a: min(n, key=lambda x: (-n[x], x)) for a, n in votes.items()}
    assert {r.id: r.label for r in blocks.rows(state, "label bigint").collect()} == labels
