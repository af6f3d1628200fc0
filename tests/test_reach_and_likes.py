"""Campaign picks, community changes and shared likes against plain Python."""

import random
from collections import Counter
from flockline.operators.graph import campaign_reach
from flockline.operators.recommend import recommend_by_shared_likes


def test_picks_add_the_most_new_followers(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(80), rng.choice([3, rng.randrange(30)])) for _ in range(250)] + [(5, 5)]  # made-up follows
    found = sorted(map(tuple, campaign_reach(spark.createDataFrame(pairs, "src bigint, dst bigint"), 6).collect()))
    followers = {b: {a for a, x in pairs if x == b and a != b} for _, b in pairs}
    expected, reached = [], set()
    for position in range(1, 7):
        n, negative = max((len(x - reached), -b) for b, x in followers.items())
        reached |= followers[-negative]
        expected.append((position, -negative, len(followers[-negative]), n, len(reached)))
    assert found == expected
    one = campaign_reach(spark.createDataFrame([(1, 2), (1, 2), (2, 2)], "src bigint, dst bigint"))
    assert [tuple(x) for x in one.collect()] == [(1, 2, 1, 1, 1)]


def test_shared_likes_are_those_of_plain_counts(spark):
    rng = random.Random(10)
    seeds = [(f"reader {r}", float(rng.choice([1, rng.randrange(40)]))) for r in range(25) for _ in range(8)]  # made-up likes
    docs = spark.createDataFrame([(float(i),) for i in [*range(35), 3]], "label double")
    found = {(x.file_name, x.position): (x.label, x.score) for x in recommend_by_shared_likes(docs, spark.createDataFrame(seeds, "file_name string, label double"), 5).collect()}
    likes = {}
    for reader, label in seeds:
        likes.setdefault(reader, set()).update({label} if label < 35 else set())
    expected = {}
    for reader, own in likes.items():
        scores = Counter()
        for other, theirs in likes.items():
            scores.update({x: len(own & theirs) for x in theirs - own} if other != reader else {})
        best = sorted((-n, x) for x, n in scores.items() if n)[:5]
        expected |= {(reader, i + 1): (x, -n) for i, (n, x) in enumerate(best)}
    assert found == expected
