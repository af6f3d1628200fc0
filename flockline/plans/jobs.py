"""End-to-end jobs: read delivered lines, compute, write their tables, return the result.

Each job takes its input and output locations as arguments. Inputs are line tables
(see :mod:`flockline.sources`); outputs are Parquet folders under ``output``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockline.operators import communities as cm
from flockline.operators import deliveries, follow_holdout, graph, post_terms, recommend, relational, topics
from flockline.session import fresh_path
from flockline.sources import corpus, follows, posts
from flockline.sources.lines import load_line_table, load_text_files, read_lines
from flockline.sources.sinks import latest_posts, write_parquet


def _lines(spark: SparkSession, path: str, input_format: str, numbered: bool = False) -> DataFrame:
    if input_format == "lines":
        return load_line_table(spark, path)
    if input_format == "text":
        return load_text_files(spark, path, numbered)
    raise ValueError("input_format must be 'lines' or 'text'")


def posts_to_parquet(spark: SparkSession, source: str, output: str, on_error: str = "drop",
                     input_format: str = "lines") -> DataFrame:
    """Convert post dumps into a typed Parquet table ``content, label``; fails if it exists.

    Map-only: no shuffle, one output file per input split.
    """
    lines = _lines(spark, source, input_format)
    typed = posts.read_posts(lines, on_error).select("content", "label")
    return write_parquet(typed, output)


def line_count_job(spark: SparkSession, source: str, output: str,
                   needles: Iterable[str] = ("a", "b"), input_format: str = "lines") -> DataFrame:
    """Count lines containing each needle and write ``needle, n_lines``."""
    lines = read_lines(_lines(spark, source, input_format))
    counts = relational.count_matching_lines(lines, "value", tuple(needles))
    return write_parquet(counts, output, mode="overwrite")


def follow_graph_report(spark: SparkSession, source: str, output: str, users: Iterable[int] | DataFrame,
                        input_format: str = "lines") -> DataFrame:
    """The follower-graph job: communities and PageRank for all accounts, suggestions for users.

    Writes ``communities`` (``id, community``) and ``ranks`` (``position, id, rank``,
    highest first) under ``output``; loop state lives under ``output/_state`` so a stopped
    run resumes. Returns ``user, id, community`` suggestions (followed accounts excluded).
    """
    edges = follows.read_follows(_lines(spark, source, input_format)).select("src", "dst")
    edges = write_parquet(edges, f"{output}/_state/edges", mode="overwrite")
    labels = graph.label_propagation(edges, 10, state_dir=f"{output}/_state/label_propagation")
    labels = write_parquet(labels, f"{output}/communities", mode="overwrite")
    ranks = graph.pagerank(edges, 50, 0.01, state_dir=f"{output}/_state/pagerank")
    ordered = graph.rank_order(ranks).orderBy("position")
    write_parquet(ordered, f"{output}/ranks", mode="overwrite")
    query = cm.user_frame(spark, users)
    return cm.recommend_follows(edges, labels, query)


def campaign_reach_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """Picks ten accounts that together reach the most followers and writes them to ``output``, which must be new."""
    edges = follows.read_follows(_lines(spark, source, input_format))
    return write_parquet(graph.campaign_reach(edges, 10), output)


def _landed_before(day: str) -> Column:
    """Whether a row landed before a UTC day began, or at an unknown time."""
    start = F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")) * 86400)
    return F.col("landed_at").isNull() | (F.col("landed_at") < start)


def community_changes_job(spark: SparkSession, source: str, output: str, day: str = "2026-11-01",
                          input_format: str = "lines") -> DataFrame:
    """Shows how the communities changed since the beginning of a UTC day; writes to ``output``, which must be new.

    The earlier communities are those of the follows that landed before, or at an unknown time.
    """
    edges = follows.read_follows_with_origin(_lines(spark, source, input_format)).select("src", "dst", "landed_at")
    edges = write_parquet(edges, fresh_path(spark, "dated-follows"))
    earlier = edges.where(_landed_before(day))
    before, after = (graph.label_propagation(x.select("src", "dst"), 10) for x in (earlier, edges))
    return write_parquet(cm.community_changes(before, after), output)


def follow_holdout_job(spark: SparkSession, source: str, output: str, day: str = "2026-11-01",
                       input_format: str = "lines") -> DataFrame:
    """Tests both follow recommenders on the follows that landed since the beginning of a UTC day.

    They know the earlier follows only. Writes ``follows`` (``src, dst, by_community, position``: each new
    follow between known accounts and who had suggested it) and ``report`` (the number of suggestions and the
    share of follows found, by recommender) under ``output``, which must be new; returns the follows.
    """
    edges = follows.read_follows_with_origin(_lines(spark, source, input_format)).select("src", "dst", "landed_at")
    edges = write_parquet(edges, fresh_path(spark, "dated-follows"))
    known, later = edges.where(_landed_before(day)), edges.where(~_landed_before(day))
    labels, suggestions = graph.label_propagation(known, 10), graph.followee_suggestions(known)
    tested = follow_holdout.later_follows(known, later)
    found = write_parquet(follow_holdout.suggested_follows(tested, labels, suggestions), f"{output}/follows")
    write_parquet(follow_holdout.recommender_report(found, known, labels, suggestions), f"{output}/report")
    return found


def link_rank_report(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """The hand-written PageRank job: writes every ranked id to ``output/ranks`` and
    returns the eleven highest (``position, id, rank``)."""
    links = follows.read_links(_lines(spark, source, input_format))
    ranks = graph.pagerank_simple(links, 20, 0.15, state_dir=f"{output}/_state/pagerank_simple")
    ranks = write_parquet(ranks, f"{output}/ranks", mode="overwrite")
    return graph.top_ranked(ranks, 11)


def topic_recommend_job(spark: SparkSession, corpus_source: str, seed_source: str, output: str,
                        seed_file: str | None = None, input_format: str = "lines") -> DataFrame:
    """The topic job: fit online LDA, report it, store the model and mixtures, recommend.

    Writes ``quality`` (log likelihood and perplexity), ``topics`` (top three terms per
    topic), the model under ``model`` (replacing an earlier one) and ``document_topics``
    (``label, topic_distribution``; fails if it exists). Returns ``label, cosine`` for the
    reader ``seed_file``; without it, all files of ``seed_source`` are one reader's.
    """
    docs = corpus.store_term_counts(_lines(spark, corpus_source, input_format))
    train = topics.sparse_corpus(docs, f"{output}/_state/corpus", overwrite=True)
    model = topics.fit_lda_online(train)
    train = topics.infer_once(model, train)
    write_parquet(topics.fit_quality(model, train), f"{output}/quality", mode="overwrite")
    write_parquet(topics.describe_topics(model, 3), f"{output}/topics", mode="overwrite")
    topics.save_topic_model(model, f"{output}/model", overwrite=True)
    mixtures = write_parquet(topics.document_topics(model, train), f"{output}/document_topics")
    seeds = corpus.read_seed_ids(_lines(spark, seed_source, input_format), [seed_file] if seed_file else None)
    return recommend.recommend_by_mixture(mixtures, seeds)


def em_topic_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """The EM topic job: number the dense corpus, fit three-topic EM LDA, save the model
    (failing if the folder exists), load it back and return its topic-term matrix."""
    docs = corpus.read_dense_counts(_lines(spark, source, input_format, numbered=True))
    docs = write_parquet(docs, f"{output}/documents", mode="overwrite")
    model = topics.fit_lda_em(topics.dense_corpus(docs))
    topics.save_topic_model(model, f"{output}/model", overwrite=False)
    loaded = topics.load_topic_model(spark, f"{output}/model")
    matrix = topics.topic_term_matrix(loaded, spark)
    return write_parquet(matrix, f"{output}/topic_terms", mode="overwrite")


LINE_CHECKS = {
    "follow_lines": follows.parse_follow_lines,
    "post_lines": posts.parse_post_lines,
    "term_count_lines": corpus.parse_term_count_lines,
    "dense_count_lines": corpus.check_dense_lines,
}


def delivery_audit_job(spark: SparkSession, sources: Mapping[str, str], output: str,
                       input_format: str = "lines") -> DataFrame:
    """Audits every delivered file: its lines, its unusable lines and the earlier file it repeats.

    ``sources`` maps kinds of lines (the keys of ``LINE_CHECKS``) to their locations. Writes
    ``table_name, file_name, landed_at, n_lines, n_rejected, copy_of`` to ``output``, which must be new.
    """
    summaries = [
        deliveries.summarise_files(LINE_CHECKS[kind](_lines(spark, path, input_format, numbered=True)))
        .withColumn("table_name", F.lit(kind))
        for kind, path in sources.items()
    ]
    files = write_parquet(reduce(DataFrame.unionByName, summaries), fresh_path(spark, "delivered-files"))
    return write_parquet(deliveries.name_copies(files), output)


def post_corpus_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """Turns post dumps into a term-count corpus for the topic jobs.

    Takes the latest version of every post. Writes ``vocabulary`` (``term, number``), ``corpus``
    (LIBSVM text, one line per post) and ``terms`` (``label, term, occurrences``) under
    ``output``, which must be new, and returns ``terms``.
    """
    latest = latest_posts(posts.read_posts_with_origin(_lines(spark, source, input_format, numbered=True)))
    counted = write_parquet(post_terms.counted_posts(latest), fresh_path(spark, "counted-posts"))
    terms = post_terms.post_terms(counted)
    numbers = write_parquet(post_terms.vocabulary(terms), f"{output}/vocabulary")
    post_terms.corpus_lines(counted, numbers).write.text(f"{output}/corpus")
    return write_parquet(terms.join(F.broadcast(numbers), "term").select("label", "term", "occurrences"), f"{output}/terms")


def post_topic_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """Finds ten topics in the posts and returns their three heaviest words: ``topic, rank, term, weight``.

    Adds a row to ``quality``, replaces ``model`` and writes the mixture of every post to
    ``document_topics`` (fails if it exists), all under ``output``.
    """
    prepared = fresh_path(spark, "post-corpus")
    post_corpus_job(spark, source, prepared, input_format)
    numbers = spark.read.parquet(f"{prepared}/vocabulary")
    train = topics.load_sparse_corpus(spark, f"{prepared}/corpus", numbers.count())
    model = topics.fit_lda_online(train)
    train = topics.infer_once(model, train)
    write_parquet(topics.fit_quality(model, train), f"{output}/quality", mode="append")
    topics.save_topic_model(model, f"{output}/model", overwrite=True)
    write_parquet(topics.document_topics(model, train), f"{output}/document_topics")
    heaviest = topics.describe_topics(model, 3).withColumn("number", F.col("term_index") + 1)
    return heaviest.join(numbers, "number").select("topic", "rank", "term", "weight")


def topic_trend_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """Shows how the share of each topic of the posts changes from week to week.

    Writes what :func:`post_topic_job` writes, and the result as ``trend``, under ``output``.
    """
    heaviest = post_topic_job(spark, source, output, input_format)
    mixtures = spark.read.parquet(f"{output}/document_topics")
    landed = latest_posts(posts.read_posts_with_origin(_lines(spark, source, input_format, numbered=True)), ["landed_at"])
    return write_parquet(topics.weekly_shares(mixtures, landed, heaviest), f"{output}/trend")


def topic_count_job(spark: SparkSession, source: str, output: str, input_format: str = "lines") -> DataFrame:
    """Compares 3, 10 and 30 topics on held-out documents, those whose label is divisible by 10.

    Adds the comparison to ``scores`` under ``output`` and replaces ``model`` by the best one.
    """
    docs = topics.sparse_corpus(corpus.store_term_counts(_lines(spark, source, input_format)))
    scores, best = topics.compare_topic_counts(docs, F.pmod(F.floor("label"), F.lit(10)) == 0)
    write_parquet(scores, f"{output}/scores", mode="append")
    if best is not None:
        topics.save_topic_model(best, f"{output}/model", overwrite=True)
    return scores


def recommender_holdout_job(spark: SparkSession, corpus_source: str, seed_source: str, output: str,
                            input_format: str = "lines") -> DataFrame:
    """Tests the recommender on one hidden document per reader.

    Writes ``positions`` (see :func:`flockline.operators.recommend.holdout_positions`) and
    ``hit_rate`` (``n_readers, hit_rate``) under ``output``, which must be new; returns the positions.
    """
    docs = corpus.store_term_counts(_lines(spark, corpus_source, input_format))
    seeds = corpus.read_seed_ids(_lines(spark, seed_source, input_format, numbered=True), with_line_no=True)
    positions = write_parquet(recommend.holdout_positions(docs, seeds), f"{output}/positions")
    rate = positions.agg(F.count(F.lit(1)).alias("n_readers"), F.avg(F.col("hit").cast("int")).alias("hit_rate"))
    write_parquet(rate, f"{output}/hit_rate")
    return positions
