"""Corpora and topics made from posts, and the choice of the number of topics."""

import datetime as dt
import re
from collections import Counter

import pytest

from flockline.operators import post_terms
from flockline.plans import jobs
from flockline.sources import corpus, posts, sinks
from flockline.sources.lines import load_line_table, load_text_files
from tests.lines import line_table


def _terms(text):
    text = re.sub(r"[hH][tT][tT][pP][sS]?://[\x21-\x7e]*", " ", text)
    chinese = [a + b for a, b in zip(text, text[1:]) if all("一" <= c <= "鿿" for c in a + b)]
    return Counter([w.lower() for w in re.findall("[A-Za-z]+", text)] + chinese)


def test_terms_equal_plain_python(spark, sf001):
    lines = load_line_table(spark, f"{sf001}/post_lines.parquet")
    latest = sinks.latest_posts(posts.read_posts_with_origin(lines)).persist()
    got = {(r.label, r.term): r.occurrences for r in post_terms.post_terms(latest).where("term IS NOT NULL").collect()}
    assert got == {(r.label, t): n for r in latest.collect() for t, n in _terms(r.content).items()}


def test_post_corpus_reads_back(spark, scratch):
    dump = ["9007199254740991\tAb ab 中文字 HTTP://t.example/x中文", "2.5\t。。", "3\told", "3\tnew中 文"]
    line_table(spark, {"posts/a.txt": dump}).write.parquet(f"{scratch}/posts")
    rows = jobs.post_corpus_job(spark, f"{scratch}/posts", f"{scratch}/out").collect()
    assert {(r.label, r.term, r.occurrences) for r in rows} == {
        (9007199254740991.0, "ab", 2), (9007199254740991.0, "中文", 2), (9007199254740991.0, "文字", 1), (3.0, "new", 1)}
    numbers = {r.term: r.number for r in spark.read.parquet(f"{scratch}/out/vocabulary").collect()}
    assert sorted(numbers.values()) == [1, 2, 3, 4]
    docs = corpus.read_term_counts(load_text_files(spark, f"{scratch}/out/corpus"), on_error="fail").collect()
    assert {d.label: dict(zip(d.indices, d["values"])) for d in docs} == {
        2.5: {}, 3.0: {numbers["new"] - 1: 1},
        9007199254740991.0: {numbers["ab"] - 1: 2, numbers["中文"] - 1: 2, numbers["文字"] - 1: 1}}


def test_post_topics_store_a_mixture_for_every_post(spark, scratch):
    dump = [f"{i}\t{'red green blue' if i % 2 else 'salt sugar flour'}" for i in range(40)] + ["99\t。"]
    line_table(spark, {"posts/a.txt": dump}).write.parquet(f"{scratch}/posts")
    heaviest = jobs.post_topic_job(spark, f"{scratch}/posts", f"{scratch}/out").collect()
    assert len(heaviest) == 30 and {r.term for r in heaviest} <= set("red green blue salt sugar flour".split())
    mixtures = {r.label: sum(r.topic_distribution) for r in spark.read.parquet(f"{scratch}/out/document_topics").collect()}
    assert mixtures.pop(99.0) == 0
    assert len(mixtures) == 40 and all(total == pytest.approx(1) for total in mixtures.values())


def test_topic_shares_are_weekly_means_of_the_stored_mixtures(spark, scratch):
    utc = dt.timezone.utc
    landed = {"sunday": dt.datetime(2026, 10, 4, 23, 59, 59, tzinfo=utc), "monday": dt.datetime(2026, 10, 5, tzinfo=utc), "unknown": None}
    text = lambda i: "red green blue" if i % 3 else "salt sugar flour"
    files = {name: [f"{i}\t{text(i)}" for i in range(k, k + 20)] for k, name in zip((0, 15, 100), landed)}  # five posts come again on Monday
    files["monday"].append("99\t。")
    line_table(spark, files, landed).write.parquet(f"{scratch}/posts")
    rows = jobs.topic_trend_job(spark, f"{scratch}/posts", f"{scratch}/out").collect()

    weeks = {dt.date(2026, 9, 28): range(15), dt.date(2026, 10, 5): range(15, 35), None: range(100, 120)}
    mixtures = {x.label: x.topic_distribution for x in spark.read.parquet(f"{scratch}/out/document_topics").collect()}
    expected = {(week, k): (len(ids), pytest.approx(sum(mixtures[i][k] for i in ids) / len(ids))) for week, ids in weeks.items() for k in range(10)}
    assert {(x.week, x.topic): (x.n_posts, x.share) for x in rows} == expected and len(rows) == 30
    assert len({(x.topic, tuple(x.terms)) for x in rows}) == 10 and all(len(set(x.terms)) == 3 for x in rows)


def test_terms_are_counted_post_by_post(spark):
    found = post_terms.post_terms(spark.createDataFrame([(1.0, "a B b"), (2.0, None), (None, "中文字")], "label double, content string"))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()  # no table of the terms of many posts
    assert {tuple(x) for x in found.collect()} == {
        (1.0, "a", 1), (1.0, "b", 2), (2.0, None, 0), (None, "中文", 1), (None, "文字", 1)}


def test_corpus_lines_are_made_without_a_shuffle(spark):
    posts = spark.createDataFrame([(3.0, "b a a c"), (1.0, "c"), (2.0, None), (-0.5, "。"), (7.0, "中文 a")], "label double, content string")
    numbers = spark.createDataFrame([("中文", 3), ("b", 1), ("a", 2)], "term string, number bigint")
    lines = post_terms.corpus_lines(post_terms.counted_posts(posts).coalesce(1), numbers)
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert [x.value for x in lines.collect()] == ["3 1:1 2:2", "1", "2", "-0.5", "7 2:1 3:1"]
    nothing = post_terms.corpus_lines(post_terms.counted_posts(posts), numbers.where("false"))
    assert {x.value for x in nothing.collect()} == {"3", "1", "2", "-0.5", "7"}
