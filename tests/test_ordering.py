"""Gap-free numbering and top-k per group."""

from pyspark.sql import functions as F

from flockline.operators.ordering import top_per_group, with_row_index, with_tie_value


def test_row_index_is_gap_free_across_partitions(spark):
    # One hot file holding most rows, plus small ones, spread over many partitions.
    rows = [("f-hot", i) for i in range(500)] + [(f"f-{k:02d}", i) for k in range(20) for i in range(7)]
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(13)
    got = with_row_index(df, ["file_name", "line_no"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(len(rows)))
    assert [(r.file_name, r.line_no) for r in got] == sorted(rows)


def test_top_per_group_with_near_ties(spark):
    df = spark.createDataFrame(
        [("g", 1, 1.0), ("g", 2, 1.0 + 1e-15), ("g", 3, 0.5), ("h", 4, 2.0)], "g string, id long, x double")
    top = top_per_group(with_tie_value(df, "x"), ["g"], [F.desc("tie_value"), F.asc("id")], 2)
    assert sorted((r.g, r.position, r.id) for r in top.collect()) == [("g", 1, 1), ("g", 2, 2), ("h", 1, 4)]
