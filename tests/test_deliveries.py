"""Audit of delivered files, line numbers of text files and the command line."""

import os

from flockline import cli
from flockline.operators import deliveries
from flockline.sources import follows
from flockline.sources.lines import load_text_files
from tests.lines import line_table


def test_copies_name_the_file_that_landed_first(spark):
    first, second = ["1 2", "x"], ["x", "1 2"]
    lines = line_table(spark, {"a": first, "b": first, "c": second, "d": second, "e": second, "f": ["1 2"]})
    landed = "CASE file_name WHEN 'a' THEN timestamp'2026-10-03' WHEN 'e' THEN NULL ELSE timestamp'2026-10-02' END"
    lines = lines.selectExpr("file_name", "line_no", "value", f"{landed} AS landed_at")
    files = deliveries.summarise_files(follows.parse_follow_lines(lines))
    rows = deliveries.name_copies(files.selectExpr("'follow_lines' AS table_name", "*")).collect()
    assert {r.file_name: (r.n_lines, r.n_rejected, r.copy_of) for r in rows} == {
        "a": (2, 1, "b"), "b": (2, 1, None), "c": (2, 1, "e"), "d": (2, 1, "e"), "e": (2, 1, None), "f": (1, 0, None)}


def test_text_lines_are_numbered_across_splits(spark, scratch):
    texts = {"a.txt": [f"line {i}" for i in range(5000)], "b.txt": ["one", "", "three"]}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        rows = load_text_files(spark, scratch, numbered=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, lines in texts.items():
        got = sorted((r.line_no, r.value) for r in rows if r.file_name.endswith(name))
        assert got == list(enumerate(lines))


def test_jobs_run_from_the_command_line(spark, scratch):
    os.mkdir(f"{scratch}/posts")
    with open(f"{scratch}/posts/dump.txt", "w") as out:
        out.write("1\tabc\n2\tb\nbroken\n")
    counts = cli.run(spark, ["line-count", f"{scratch}/posts", f"{scratch}/counts"])
    assert {r.needle: r.n_lines for r in counts.collect()} == {"a": 1, "b": 3}
    assert cli.run(spark, ["posts-to-parquet", f"{scratch}/posts", f"{scratch}/typed"]).count() == 2
