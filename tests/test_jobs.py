"""End-to-end jobs: outputs, column order and refusal to overwrite."""

import os

import pytest
from flockline.plans import jobs, queries
from tests.lines import line_table


def test_posts_to_parquet_writes_typed_table_once(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "post_lines.parquet")
    out = f"{scratch}/posts"
    written = jobs.posts_to_parquet(spark, source, out)
    assert written.columns == ["content", "label"]
    assert spark.read.parquet(out).count() == written.count() > 0
    with pytest.raises(Exception):
        jobs.posts_to_parquet(spark, source, out)


def test_line_count_job_counts_needles(spark, scratch):
    line_table(spark, {"posts/a.txt": ["1\tab", "2\tb", "", "3\tB"]}).write.parquet(f"{scratch}/lines")
    counts = jobs.line_count_job(spark, f"{scratch}/lines", f"{scratch}/counts")
    assert {r.needle: r.n_lines for r in counts.collect()} == {"a": 1, "b": 2}


def test_rejected_lines_are_in_the_quarantine_table(spark, scratch):
    line_table(spark, {"follows/a.txt": ["1 2", "", "3  4", "5 6"]}).write.parquet(f"{scratch}/follow_lines.parquet")
    queries.follow_line_rejects(spark, scratch, f"{scratch}/rejects")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert sorted((r.line_no, r.raw) for r in rejects.collect()) == [(1, ""), (2, "3  4")]
