"""Streams over files landing in two waves equal the batch answer, with no double counting."""

import pytest
from pyspark.sql import functions as F
from flockline.sources import follows, posts
from flockline.sources.lines import read_lines
from tests.lines import line_table

# Made-up post and follow files for the stream.
POST_FILES = {
    "posts/d1.txt": ["1\tabc", "2\tbbb", "bad"],
    "posts/d2.txt": ["3\tA only\r", "1\tabc"],
    "posts/d3.txt": ["", "4\tab", "5\t"],
}
FOLLOW_FILES = {
    "follows/h1.txt": ["1 2", "1 2", "2 1", "x y"],
    "follows/h2.txt": ["3 1", "1 2"],
    "follows/h3.txt": ["1 2", "4 4", "5  6"],
}


def _land(spark, folder, files, names):
    for name in names:
        line_table(spark, {name: files[name]}).write.parquet(f"{folder}/{name.replace('/', '_')}")


def test_merges_are_idempotent(spark, scratch):
    import datetime as dt
    from flockline.sources import merges
    utc = dt.timezone.utc
    landed = {"posts/a.txt": dt.datetime(2026, 10, 1, tzinfo=utc), "posts/b.txt": dt.datetime(2026, 10, 5, tzinfo=utc)}
    # Made-up dumps: post 1 is edited in the later file.
    files = {"posts/a.txt": ["1\told text", "2\tsame"], "posts/b.txt": ["1\tnew text"]}
    versions = posts.read_posts_with_origin(line_table(spark, files, landed))
    table = f"{scratch}/posts"
    merges.merge_posts_latest(versions.where(F.col("file_name") == "posts/b.txt"), table)
    merges.merge_posts_latest(versions.where(F.col("file_name") == "posts/a.txt"), table)
    again = merges.merge_posts_latest(versions, table)
    assert sorted((r.label, r.content) for r in again.collect()) == [(1.0, "new text"), (2.0, "same")]

    edge_files = {"f/a.txt": ["1 2", "1 2"], "f/b.txt": ["1 2", "2 3"]}
    edges = follows.read_follows_with_origin(line_table(spark, edge_files))
    etable = f"{scratch}/edges"
    merges.merge_follow_edges(edges.where(F.col("file_name") == "f/a.txt"), etable)
    merges.merge_follow_edges(edges, etable)
    final = merges.merge_follow_edges(edges.where(F.col("file_name") == "f/b.txt"), etable)
    assert sorted((r.src, r.dst, r.n_files) for r in final.collect()) == [(1, 2, 2), (2, 3, 1)]


def test_an_update_rewrites_only_its_buckets_and_a_repeated_one_counts_once(spark, scratch):
    import os
    from flockline.sources.bucketed import BucketedTable
    table = BucketedTable(spark, f"{scratch}/t", ["id"], "id bigint, n bigint", buckets=8)
    total = lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n"))
    table.update(spark.range(100).withColumn("n", F.lit(1)), total)
    for _ in range(2):
        found = table.update(spark.range(1).withColumn("n", F.lit(5)), total, version=2)
        assert {x.id: x.n for x in found.collect()} == {0: 6} | dict.fromkeys(range(1, 100), 1)
    written = [[x for x in os.listdir(f"{scratch}/t/{folder}") if x.startswith("bucket")] for folder in ("v=000000001-1", "v=000000002-1", "v=000000002-2")]
    assert [len(x) for x in written] == [8, 1, 1]
    found = table.update(spark.createDataFrame([(1000, 7), (1001, 7)], "id bigint, n bigint"), total, version=3)
    found = table.update(spark.createDataFrame([(3, 7)], "id bigint, n bigint"), total, version=3)  # replaces all of the third
    assert {x.id: x.n for x in found.collect()} == {0: 6, 3: 8} | {x: 1 for x in range(1, 100) if x != 3}


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    import os
    from flockline.sources.bucketed import BucketedTable
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1MB")
    try:
        table = BucketedTable(spark, f"{scratch}/t", ["id"], "id bigint, n bigint", buckets=1)
        found = table.update(spark.range(1_000_000).withColumn("n", F.lit(1)), lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n")))
    finally:
        spark.conf.set(size, before)
    assert found.count() == 1_000_000
    assert len([x for x in os.listdir(f"{scratch}/t/v=000000001-1/bucket=0") if x.endswith(".parquet")]) > 1


@pytest.fixture
def no_small_tables(spark):
    """Joins as for large tables: Spark does not broadcast a table on its own."""
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    yield
    spark.conf.set(size, before)


def _one_large_file(spark):
    """The lines of one follow file, read by four tasks."""
    return spark.range(0, 4000, 1, 4).select(
        F.lit("f/a.txt").alias("file_name"), F.col("id").alias("line_no"), F.format_string("%d %d", F.col("id"), F.col("id") + 1).alias("value"),
        F.timestamp_seconds(F.lit(1_790_000_000)).alias("landed_at"))


def test_a_large_file_lands_from_several_tasks(spark, scratch, no_small_tables):
    from flockline.sources.lines import land_in_order
    land_in_order(_one_large_file(spark), f"{scratch}/landing", 1, lambda: None)
    landed = spark.read.parquet(f"{scratch}/landing/*")
    assert landed.count() == 4000 and len(landed.inputFiles()) == 4
