"""Named queries over a delivery folder.

A delivery folder holds one Parquet line table per kind of input file:
``follow_lines``, ``post_lines``, ``term_count_lines``, ``dense_count_lines`` and
``seed_lines`` (plus ``embeddings`` with stored document vectors). Each function here
reads what it needs from ``folder`` and returns the query's DataFrame. Queries that write
(jobs, merges, streams) put their outputs in a new folder under the session's work folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from flockline.operators import approx as approx_ops
from flockline.operators import graph, recommend, relational, term_index
from flockline.plans import jobs
from flockline.session import fresh_path
from flockline.sources import corpus, follows, merges, posts, sinks
from flockline.sources.lines import land_in_order, load_line_table, read_lines as _read_lines

POST_LINK_NEEDLE = "http://t.example/"
EMBEDDING_SEEDS = (9, 10)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_line_table(spark, table_path(folder, name))


def _edges(spark, folder):
    return follows.read_follows(_lines(spark, folder, "follow_lines"))


def _shared_edges(spark, folder):
    """Parsed edges for queries that read them several times, parsed once."""
    return _edges(spark, folder).select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)


def _docs(spark, folder):
    return corpus.store_term_counts(_lines(spark, folder, "term_count_lines"))


def _plain_docs(spark, folder):
    """Documents without the corpus-wide ``size``, which takes a second scan."""
    return corpus.read_term_count_documents(_lines(spark, folder, "term_count_lines")).select("label", "indices", "values")


def _seeds(spark, folder, files=None):
    return corpus.read_seed_ids(_lines(spark, folder, "seed_lines"), files)


# --- Readers and quarantine ---------------------------------------------------------------

def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read_lines(_lines(spark, folder, "post_lines"))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.read_posts(_lines(spark, folder, "post_lines")).select("label", "content")


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    return follows.read_links(_lines(spark, folder, "follow_lines"))


def read_follows(spark: SparkSession, folder: str) -> DataFrame:
    return _edges(spark, folder)


def read_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_term_counts(_lines(spark, folder, "term_count_lines"))


def read_dense_counts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_dense_counts(_lines(spark, folder, "dense_count_lines"))


def read_seed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _seeds(spark, folder)


def _quarantined(rejects: DataFrame, table: str | None) -> DataFrame:
    """Writes rejected lines as a new table, at ``table`` or in the work folder, and returns it."""
    return sinks.write_parquet(rejects, table or fresh_path(rejects.sparkSession, "rejects"))


def post_line_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return _quarantined(posts.post_line_rejects(_lines(spark, folder, "post_lines")), table)


def follow_line_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return _quarantined(follows.follow_line_rejects(_lines(spark, folder, "follow_lines")), table)


def term_count_line_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return _quarantined(corpus.term_count_line_rejects(_lines(spark, folder, "term_count_lines")), table)


def dense_line_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return _quarantined(corpus.dense_line_rejects(_lines(spark, folder, "dense_count_lines")), table)


def delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    sources = {kind: table_path(folder, kind) for kind in jobs.LINE_CHECKS}
    return jobs.delivery_audit_job(spark, sources, fresh_path(spark, "delivery-audit"))


# --- Posts and lines ------------------------------------------------------------------------

def posts_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.posts_to_parquet(spark, table_path(folder, "post_lines"), fresh_path(spark, "posts"))


def posts_containing(spark: SparkSession, folder: str, needle: str = POST_LINK_NEEDLE) -> DataFrame:
    return relational.filter_contains(read_posts(spark, folder), "content", needle)


def line_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.line_count_job(spark, table_path(folder, "post_lines"), fresh_path(spark, "line-counts"))


def post_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return relational.post_id_conflicts(read_posts(spark, folder))


def merge_posts_latest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    versions = posts.read_posts_with_origin(_lines(spark, folder, "post_lines"))
    merged = merges.merge_posts_latest(versions, table or fresh_path(spark, "posts-latest"))
    return merged.select("label", "content", "file_name", "landed_at")


def merge_follow_edges(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    edges = follows.read_follows_with_origin(_lines(spark, folder, "follow_lines"))
    return merges.merge_follow_edges(edges, table or fresh_path(spark, "follow-edges"))


def corpus_term_totals(spark: SparkSession, folder: str) -> DataFrame:
    return relational.corpus_term_totals(_plain_docs(spark, folder))


# --- Follower graph ---------------------------------------------------------------------------

def account_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.account_vertices(_edges(spark, folder))


def distinct_follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_follow_edges(_edges(spark, folder))


def follow_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_adjacency(_edges(spark, folder))


def pagerank(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return graph.pagerank(_edges(spark, folder), 50, 0.01, state_dir=state_dir)


def pagerank_simple(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return graph.pagerank_simple(read_links(spark, folder), 20, 0.15, state_dir=state_dir)


def top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_ranked(pagerank_simple(spark, folder), 11)


def rank_order(spark: SparkSession, folder: str) -> DataFrame:
    return graph.rank_order(pagerank(spark, folder))


def label_propagation(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return graph.label_propagation(_edges(spark, folder), 10, state_dir=state_dir)


def pagerank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank_comparison(pagerank_simple(spark, folder), pagerank(spark, folder))


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_follows(_edges(spark, folder))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follower_counts(_edges(spark, folder))


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follower_growth(follows.read_follows_with_origin(_lines(spark, folder, "follow_lines")))


def followee_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return graph.followee_suggestions(_edges(spark, folder))


def dangling_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.dangling_accounts(_edges(spark, folder))


def campaign_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.campaign_reach_job(spark, table_path(folder, "follow_lines"), fresh_path(spark, "campaign-reach"))


def community_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.community_changes_job(spark, table_path(folder, "follow_lines"), fresh_path(spark, "community-changes"))


def follow_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.follow_holdout_job(spark, table_path(folder, "follow_lines"), fresh_path(spark, "follow-holdout"))


def link_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.link_rank_report(spark, table_path(folder, "follow_lines"), fresh_path(spark, "link-rank"))


def follow_graph_report(spark: SparkSession, folder: str, users: Iterable[int]) -> DataFrame:
    return jobs.follow_graph_report(spark, table_path(folder, "follow_lines"), fresh_path(spark, "follow-graph"), users)


# --- Approximate graph questions ----------------------------------------------------------------

def approx_account_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_account_count(_edges(spark, folder))


def approx_top_followed(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.top_followed(_edges(spark, folder), 100)


# --- Documents and readers -----------------------------------------------------------------------

def seed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.seed_documents(_plain_docs(spark, folder), _seeds(spark, folder))


def seed_label_mean(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.seed_label_mean(_plain_docs(spark, folder), _seeds(spark, folder))


def seed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.seed_profiles(_docs(spark, folder), _seeds(spark, folder))


def seed_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.seed_cohesion(_docs(spark, folder), _seeds(spark, folder))


def recommend_documents(spark: SparkSession, folder: str, seed_file: str) -> DataFrame:
    return recommend.recommend_documents(_docs(spark, folder), _seeds(spark, folder, [seed_file]))


def unseen_documents(spark: SparkSession, folder: str, seed_file: str) -> DataFrame:
    return recommend.unseen_documents(_plain_docs(spark, folder), _seeds(spark, folder, [seed_file]))


def recommend_documents_per_reader(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommend_documents_per_reader(_docs(spark, folder), _seeds(spark, folder), 20)


def approx_recommend_documents(spark: SparkSession, folder: str) -> DataFrame:
    return term_index.approx_recommend_documents(_docs(spark, folder), _seeds(spark, folder), 20)


def recommend_by_shared_likes(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommend_by_shared_likes(_docs(spark, folder), _seeds(spark, folder), 20)


def recommend_embeddings(spark: SparkSession, folder: str, seeds: Iterable[int] = EMBEDDING_SEEDS) -> DataFrame:
    stored = spark.read.parquet(table_path(folder, "embeddings"))
    return recommend.recommend_embeddings(stored, list(seeds))


# --- Topic models ------------------------------------------------------------------------------------


def topic_recommend_job(spark: SparkSession, folder: str, seed_file: str) -> DataFrame:
    return jobs.topic_recommend_job(
        spark, table_path(folder, "term_count_lines"), table_path(folder, "seed_lines"),
        fresh_path(spark, "topic-job"), seed_file)


def em_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.em_topic_job(spark, table_path(folder, "dense_count_lines"), fresh_path(spark, "em-job"))


def post_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.post_corpus_job(spark, table_path(folder, "post_lines"), fresh_path(spark, "post-corpus-job"))


def post_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.post_topic_job(spark, table_path(folder, "post_lines"), fresh_path(spark, "post-topic-job"))


def topic_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.topic_trend_job(spark, table_path(folder, "post_lines"), fresh_path(spark, "topic-trend"))


def topic_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.topic_count_job(spark, table_path(folder, "term_count_lines"), fresh_path(spark, "topic-count-job"))


def recommender_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recommender_holdout_job(
        spark, table_path(folder, "term_count_lines"), table_path(folder, "seed_lines"), fresh_path(spark, "holdout-job"))


# --- Streams (run to completion over the files present, then read the sink) -------------------------
