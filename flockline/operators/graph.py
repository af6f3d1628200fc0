"""Follower-graph analytics as DataFrame jobs: vertices, degrees, PageRank, communities.

Edges are rows ``src, dst`` where ``src`` follows ``dst``. Unless an operator says it works
on distinct pairs, repeated edge rows count each time (the graph is a multigraph).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockline.operators.edge_blocks import EdgeBlocks
from flockline.operators.iterative import StepStore, run_steps
from flockline.operators.ordering import top_per_group, with_row_index, with_tie_value
from flockline.operators.skew import HotKeySplit
from flockline.session import fresh_path
from flockline.sources.sinks import write_parquet


#: Ranks that differ by less than this share of the higher one count as equal.
TIE = 1e-12


def account_vertices(edges: DataFrame) -> DataFrame:
    """Every id that occurs as ``src`` or ``dst``, once (``id``)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def distinct_follow_edges(edges: DataFrame) -> DataFrame:
    """One row per directed pair; self-follows stay."""
    return edges.select("src", "dst").distinct()


def follow_adjacency(edges: DataFrame) -> DataFrame:
    """``src, neighbors, out_degree``: each follower's distinct followees, ascending."""
    return (
        distinct_follow_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"), F.count(F.lit(1)).alias("out_degree"))
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct pairs with their multiplicity ``weight`` (pre-aggregated map-side)."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def follower_counts(edges: DataFrame) -> DataFrame:
    """``id, followers, edge_rows`` for every followed account.

    Two aggregations instead of a distinct count: pairs first (spreads a popular account's
    rows over many tasks), then per account, both with map-side partial aggregation.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("followers"), F.sum("n").alias("edge_rows")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``account_a < account_b`` that follow each other, by one aggregation."""
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("account_a"),
        F.greatest("src", "dst").alias("account_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        e.groupBy("account_a", "account_b")
        .agg(F.bool_or("forward").alias("f"), F.bool_or(~F.col("forward")).alias("b"))
        .where(F.col("f") & F.col("b"))
        .select("account_a", "account_b")
    )


def dangling_accounts(edges: DataFrame) -> DataFrame:
    """Vertices lacking outgoing or incoming edges: ``id, has_out, has_in``."""
    end = lambda name: F.struct(F.col(name).alias("id"), F.lit(name == "src").alias("follows"))
    ends = edges.select(F.inline(F.array(end("src"), end("dst"))))
    flags = ends.groupBy("id").agg(F.bool_or("follows").alias("has_out"), F.bool_or(~F.col("follows")).alias("has_in"))
    return flags.where(~(F.col("has_out") & F.col("has_in")))


def _store(edges: DataFrame, state_dir: str | None, name: str, every: int, *parameters: float) -> StepStore:
    """Loop state of one job: under ``state_dir``, each input and set of parameters has its own."""
    spark = edges.sparkSession
    if state_dir is None:
        return StepStore(spark, fresh_path(spark, name), every)
    rows, total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return StepStore(spark, "/".join([state_dir.rstrip("/"), "_".join(map(str, [name, *parameters, rows, total]))]), every)


def _release(blocks: EdgeBlocks, *cached: DataFrame) -> None:
    """Frees what a loop kept in memory; its last state is a written table. Newest caches come first."""
    blocks.release()
    for df in cached:
        df.unpersist()


def pagerank(
    edges: DataFrame,
    iterations: int = 50,
    reset: float = 0.01,
    state_dir: str | None = None,
    save_every: int = 5,
) -> DataFrame:
    """PageRank on the multigraph, normalised so the ranks sum to the vertex count.

    Every vertex starts at 1.0; each step sets
    ``rank'(v) = reset + (1 - reset) * sum over edge rows u->v of rank(u) / outdeg(u)``,
    exactly ``iterations`` times. Rank held by vertices without out-edges is lost each
    step; at the end every rank is multiplied by ``N / sum(rank)``.

    Repeated edges are folded into a weight before the loop. Loop state is written to
    ``state_dir`` every ``save_every`` steps; a rerun with the same folder, edges and reset resumes there.
    """
    w = weighted_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    out = w.groupBy("src").agg(F.sum("weight").alias("outdeg"))
    blocks = EdgeBlocks(w.join(out, "src").select("src", "dst", (F.col("weight") / F.col("outdeg")).alias("share")))
    keep = 1.0 - reset

    def step(ranks: DataFrame, _: int) -> DataFrame:
        return blocks.pass_on(ranks, lambda x: x[0], lambda x, received: [reset + keep * received])

    store = _store(w, state_dir, "pagerank-blocks", save_every, reset)
    start = lambda: blocks.state(account_vertices(w).select("id", F.lit(1.0).alias("rank")))
    ranks = blocks.rows(run_steps(store, start, step, iterations), "rank double")
    _release(blocks, w)
    totals = ranks.agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n"))
    result = ranks.crossJoin(F.broadcast(totals)).select(
        "id", (F.col("rank") * F.col("n") / F.col("total")).alias("rank")
    )
    return result


def pagerank_simple(
    links: DataFrame,
    iterations: int = 20,
    reset: float = 0.15,
    state_dir: str | None = None,
    save_every: int = 5,
) -> DataFrame:
    """PageRank on distinct string edges where ids that receive nothing drop out.

    Ranks start at 1.0 for every id with an out-edge. Each step, every ranked id sends
    ``rank / outdeg`` along each distinct edge; only ids that received something keep a
    rank, ``reset + (1 - reset) * received``. Unnormalised; ``id string, rank double``.
    The steps work on numbers that stand for the ids, so they shuffle no text.
    """
    pairs = links.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    numbers = with_row_index(account_vertices(pairs), ["id"], "number")
    number_of = lambda end: numbers.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"))
    e = pairs.join(number_of("src"), "src").join(number_of("dst"), "dst").select(
        F.col("src_number").alias("src"), F.col("dst_number").alias("dst")).persist(StorageLevel.MEMORY_AND_DISK)
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    blocks = EdgeBlocks(e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("share")))
    keep = 1.0 - reset

    def step(ranks: DataFrame, _: int) -> DataFrame:
        # Every rank is above 0, so 0 stands for an id without one.
        return blocks.pass_on(ranks, lambda x: x[0], lambda x, received: [(reset + keep * received) * (received > 0)])

    def start() -> DataFrame:
        ids = numbers.select(F.col("number").alias("id")).join(out.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")), "id", "left")
        return blocks.state(ids.fillna(0.0, ["rank"]))

    store = _store(pairs, state_dir, "pagerank-simple-blocks", save_every, reset)
    ranks = blocks.rows(run_steps(store, start, step, iterations), "rank double").where("rank > 0")
    _release(blocks, e, pairs)
    return ranks.withColumnRenamed("id", "number").join(numbers, "number").select("id", "rank")


def label_propagation(
    edges: DataFrame,
    steps: int = 10,
    state_dir: str | None = None,
    save_every: int = 5,
) -> DataFrame:
    """Synchronous majority-vote label propagation: ``id, community``.

    Labels start as the vertex ids. In each step every edge row u->v gives v one vote for
    u's label and u one vote for v's label (a mutual follow counts twice, a self-follow
    votes twice for the own label); all vertices then take their most-voted label at once,
    ties to the smallest label. Integer counts keep the result independent of partitioning.
    """
    w = weighted_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    both = w.select(F.col("dst").alias("receiver"), F.col("src").alias("sender"), "weight").union(
        w.select(F.col("src").alias("receiver"), F.col("dst").alias("sender"), "weight")
    )
    blocks = EdgeBlocks(both.groupBy(F.col("sender").alias("src"), F.col("receiver").alias("dst")).agg(F.sum("weight").alias("share")))
    store = _store(w, state_dir, "label-propagation-blocks", save_every)
    start = lambda: blocks.state(account_vertices(w).select("id", F.col("id").alias("label")))
    labels = blocks.rows(run_steps(store, start, lambda labels, _: blocks.vote(labels), steps), "community bigint")
    _release(blocks, w)
    return labels


def rank_order(ranks: DataFrame) -> DataFrame:
    """Every id with its 1-based position, highest rank first; near-equal ranks by id."""
    ordered = with_row_index(with_tie_value(ranks, "rank"), [F.desc("tie_value"), F.asc("id")], "position0")
    return ordered.select((F.col("position0") + 1).alias("position"), "id", "rank")


def top_ranked(ranks: DataFrame, n: int = 11) -> DataFrame:
    """The ``n`` highest ranks, ``position`` 1..n; near-equal ranks ordered by id.

    Only the highest rows, and those whose ranks are nearly equal to the last of them, are sorted.
    """
    lowest, below = ranks.select("rank").orderBy(F.desc("rank")).limit(n).agg(F.min("rank")).first()[0], None
    while lowest != below:  # a run of near-equal ranks goes on as long as the next one is near
        below, lowest = lowest, ranks.where(F.col("rank") >= F.lit(lowest) - TIE * F.abs(F.lit(lowest))).agg(F.min("rank")).first()[0]
    top = with_tie_value(ranks.where(F.col("rank") >= F.lit(lowest)), "rank", TIE).orderBy(F.desc("tie_value"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("tie_value"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "rank")


def pagerank_comparison(simple_ranks: DataFrame, ranks: DataFrame) -> DataFrame:
    """Both PageRanks side by side, matched on the id's text: ``id, rank_simple, rank``."""
    left = simple_ranks.select("id", F.col("rank").alias("rank_simple"))
    right = ranks.select(F.col("id").cast("string").alias("id"), "rank")
    return left.join(right, "id", "full").select("id", "rank_simple", "rank")


def follower_growth(sightings: DataFrame) -> DataFrame:
    """``id, day, new_followers, followers_so_far`` from follow edges ``src, dst, landed_at``.

    A pair counts once, on the UTC day it first landed. Pairs without a landing time have a
    null day, which comes before all others. An account has at most one row per day.
    """
    pairs = sightings.groupBy("src", "dst").agg(F.min("landed_at").alias("first_landed"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed") / 86400).cast("int"))
    daily = pairs.groupBy(F.col("dst").alias("id"), day.alias("day")).agg(F.count(F.lit(1)).alias("new_followers"))
    so_far = Window.partitionBy("id").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("followers_so_far", F.sum("new_followers").over(so_far))


def followee_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """``user, position, id, via``: for every account, the ``k`` accounts that most of its followees follow.

    Accounts it follows already and itself are left out; ties go to the smaller id. The
    followers of a popular account are spread over several tasks, and paths are counted
    before they are shuffled. Returns a written table.
    """
    pairs = edges.select("src", "dst").where("src != dst").distinct()
    followers = HotKeySplit(pairs, "dst")
    followed = followers.rows.select("src", "dst")
    onward = followed.select(F.col("src").alias("middle"), F.col("dst").alias("id"))
    paths = followers.join(onward, "middle").where("src != id").groupBy(F.col("src").alias("user"), "id").agg(
        F.count(F.lit(1)).alias("via"))
    known = followed.select(F.col("src").alias("user"), F.col("dst").alias("id"))
    top = top_per_group(paths.join(known, ["user", "id"], "left_anti"), ["user"], [F.desc("via"), F.asc("id")], k)
    written = write_parquet(top.select("user", "position", "id", "via"), fresh_path(edges.sparkSession, "followee-suggestions"))
    followers.release()
    return written


def campaign_reach(edges: DataFrame, picks: int = 10) -> DataFrame:
    """Picks accounts one after another, each adding the most followers that no earlier pick has.

    Returns ``position, id, followers, new_followers, reached``; ties go to the smallest id, and
    picking ends early when nobody is left to reach. After each pick, only the follows of accounts
    that are not reached yet are kept, as a written table.
    """
    spark = edges.sparkSession
    left = write_parquet(edges.select("src", "dst").where("src != dst").distinct(), fresh_path(spark, "follows"))
    followers, found, reached = left, [], 0
    for position in range(1, picks + 1):
        best = left.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("dst")).first()
        if best is None:
            break
        reached += best.n
        found.append((position, best.dst, best.n, reached))
        left = left.join(left.where(F.col("dst") == best.dst).select("src"), "src", "left_anti")
        left = write_parquet(left, fresh_path(spark, "follows-left"))
    chosen = spark.createDataFrame(found, "position int, id bigint, new_followers bigint, reached bigint")
    totals = followers.join(F.broadcast(chosen.select(F.col("id").alias("dst"))), "dst").groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("followers"))
    return chosen.join(totals, "id").select("position", "id", "followers", "new_followers", "reached")
