"""Line parsers: valid rows, skipped rows and reject reasons on hand-made lines."""

import pytest
from pyspark.sql import functions as F

from flockline.functions.text import as_long, control_trim, padded_long
from flockline.sources import corpus, follows, posts
from flockline.sources.lines import read_lines
from tests.lines import line_table


def test_read_lines_strips_one_cr(spark):
    t = line_table(spark, {"p.txt": ["a\r", "b\r\r", "", " c "]})
    assert [r.value for r in read_lines(t).collect()] == ["a", "b\r", "", " c "]


def test_read_posts_fields_and_trimming(spark):
    # Made-up post lines, including deliberately malformed ones.
    t = line_table(spark, {"p.txt": [
        "7\t hello \tlost\r",       # extra field dropped, content trimmed
        "8\t你好　",              # U+3000 is text and stays
        "12.0\tsame id",            # id written with a fraction
        "\x0b9\x1f\tctrl",          # control characters around the id
        "",                         # empty
        "9",                        # id only
        "9\t",                      # id and a tab
        "x\ttext",                  # not a number
        "null\tnull",
        "5\t \t",                   # second field is a space: kept, content empty
    ]})
    got = sorted((r.label, r.content) for r in posts.read_posts(t).collect())
    assert got == [(5.0, ""), (7.0, "hello"), (8.0, "你好　"), (9.0, "ctrl"), (12.0, "same id")]
    reasons = sorted((r.raw, r.reason) for r in posts.post_line_rejects(t).collect())
    assert reasons == [("", "too_few_fields"), ("9", "too_few_fields"), ("9\t", "too_few_fields"),
                       ("null\tnull", "bad_id"), ("x\ttext", "bad_id")]


def test_read_posts_fail_mode_raises(spark):
    t = line_table(spark, {"p.txt": ["1\tok", "broken"]})
    with pytest.raises(Exception):
        posts.read_posts(t, on_error="fail").collect()


def test_read_follows_spacing_rules(spark):
    t = line_table(spark, {"f.txt": [
        "1 2", "1 2 ", "1 2\r", "1  2", " 1 2", "1\t2", "1", "", "1 2 3", "u1 2", "1 -",
        "1,2 3", "+4 -5", "99999999999999999999 1", "1\t 2",
    ]})
    valid = sorted((r.src, r.dst) for r in follows.read_follows(t).collect())
    assert valid == sorted([(1, 2), (1, 2), (1, 2), (1, 2), (4, -5), (1, 2)])
    reasons = {r.raw: r.reason for r in follows.follow_line_rejects(t).collect()}
    assert reasons == {
        "1  2": "bad_id", " 1 2": "bad_id", "1\t2": "too_few_fields", "1": "too_few_fields",
        "": "too_few_fields", "u1 2": "bad_id", "1 -": "bad_id", "1,2 3": "bad_id",
        "99999999999999999999 1": "bad_id",
    }


def test_follow_lines_are_split_once(spark):
    t = line_table(spark, {"f.txt": ["1 2"]})
    for edges in (follows.read_follows(t), follows.read_follows_with_origin(t), follows.read_links(t)):
        assert edges._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_padded_numbers_equal_trimmed_ones(spark):
    texts = ["7", " 7\t", "\x00+7\x1f", "\x7f7", "7\x85", "7 7", "", " ", "-", "7.0", "9223372036854775808", "\u30007"]
    rows = spark.createDataFrame([(x,) for x in texts], "x string")
    found = rows.select(padded_long(F.col("x")), as_long(control_trim(F.col("x")))).collect()
    assert [a for a, _ in found] == [b for _, b in found] == [7, 7, 7] + [None] * 9


def test_read_links_whitespace_runs(spark):
    t = line_table(spark, {"f.txt": ["1  2", " a\tb c ", "solo", "", "x -\r"]})
    assert sorted((r.src, r.dst) for r in follows.read_links(t).collect()) == [("1", "2"), ("a", "b"), ("x", "-")]


def test_read_term_counts_and_reasons(spark):
    t = line_table(spark, {"t.txt": [
        "10 1:2 3:1", "11", "  12  2:5  ", "# comment", "", "x 1:1", "13 1:x", "14 0:1", "15 3:1 2:1",
        "16.0 4:1.5", "17 2:1 2:1",
    ]})
    docs = {r.label: (r.size, list(r.indices), list(r.values)) for r in corpus.read_term_counts(t).collect()}
    assert docs == {
        10.0: (4, [0, 2], [2.0, 1.0]), 11.0: (4, [], []), 12.0: (4, [1], [5.0]), 16.0: (4, [3], [1.5]),
    }
    reasons = {r.raw: r.reason for r in corpus.term_count_line_rejects(t).collect()}
    assert reasons == {"x 1:1": "bad_label", "13 1:x": "bad_term", "14 0:1": "bad_order",
                       "15 3:1 2:1": "bad_order", "17 2:1 2:1": "bad_order"}


def test_read_dense_counts_gap_free_in_file_order(spark):
    t = line_table(spark, {
        "b.txt": ["1 2 3", "4 5 6\r"],
        "a.txt": ["0 0 0", "1  2 3", "7 8 9 10", " 2 2 2 ", "x 1 1"],
        "c.txt": ["3 3 3.0"],
    })
    got = [(r.doc_id, list(r.features)) for r in corpus.read_dense_counts(t).orderBy("doc_id").collect()]
    assert got == [(0, [0.0, 0.0, 0.0]), (1, [2.0, 2.0, 2.0]), (2, [1.0, 2.0, 3.0]), (3, [4.0, 5.0, 6.0]),
                   (4, [3.0, 3.0, 3.0])]
    reasons = {r.raw: r.reason for r in corpus.dense_line_rejects(t).collect()}
    assert reasons == {"1  2 3": "bad_number", "7 8 9 10": "bad_width", "x 1 1": "bad_number"}


def test_read_seed_ids(spark):
    t = line_table(spark, {"seeds/r1.txt": ["5", " 6", "7.0", "#x", "", "abc", "5"], "seeds/r2.txt": ["8"]})
    got = sorted((r.file_name, r.label) for r in corpus.read_seed_ids(t).collect())
    assert got == [("seeds/r1.txt", 5.0), ("seeds/r1.txt", 5.0), ("seeds/r1.txt", 6.0), ("seeds/r1.txt", 7.0),
                   ("seeds/r2.txt", 8.0)]
    only = corpus.read_seed_ids(t, ["seeds/r2.txt"]).collect()
    assert [(r.file_name, r.label) for r in only] == [("seeds/r2.txt", 8.0)]
