"""Runs a job from the command line, for example with ``spark-submit flockline/cli.py``.

Usage: ``cli.py JOB INPUT... OUTPUT``. Inputs are folders of delivered text files, or stored
line tables with ``--input-format lines``. The first rows of the result are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flockline.plans import jobs

ONE_INPUT = {
    "posts-to-parquet": jobs.posts_to_parquet,
    "line-count": jobs.line_count_job,
    "link-rank": jobs.link_rank_report,
    "campaign-reach": jobs.campaign_reach_job,
    "community-changes": jobs.community_changes_job,
    "follow-holdout": jobs.follow_holdout_job,
    "em-topics": jobs.em_topic_job,
    "post-corpus": jobs.post_corpus_job,
    "post-topics": jobs.post_topic_job,
    "topic-trend": jobs.topic_trend_job,
    "topic-count": jobs.topic_count_job,
}
CORPUS_AND_SEEDS = {"topic-recommend": jobs.topic_recommend_job, "recommender-holdout": jobs.recommender_holdout_job}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="flockline", description="Runs one job over delivered files.")
    top.add_argument("--input-format", choices=("text", "lines"), default="text")
    commands = top.add_subparsers(dest="job", required=True)
    for name in ONE_INPUT:
        commands.add_parser(name).add_argument("source")
    for name in CORPUS_AND_SEEDS:
        command = commands.add_parser(name)
        command.add_argument("corpus")
        command.add_argument("seeds")
    graph = commands.add_parser("follow-graph")
    graph.add_argument("source")
    graph.add_argument("--users", type=int, nargs="+", required=True, help="accounts that get suggestions")
    audit = commands.add_parser("delivery-audit")
    for kind in jobs.LINE_CHECKS:
        audit.add_argument(kind)
    for command in commands.choices.values():
        command.add_argument("output")
    return top


def run(spark: SparkSession, arguments: list[str] | None = None) -> DataFrame:
    """Runs the job that ``arguments`` name and returns its result."""
    args = parser().parse_args(arguments)
    options = {"input_format": args.input_format}
    if args.job in ONE_INPUT:
        return ONE_INPUT[args.job](spark, args.source, args.output, **options)
    if args.job in CORPUS_AND_SEEDS:
        return CORPUS_AND_SEEDS[args.job](spark, args.corpus, args.seeds, args.output, **options)
    if args.job == "follow-graph":
        return jobs.follow_graph_report(spark, args.source, args.output, args.users, **options)
    return jobs.delivery_audit_job(spark, {kind: getattr(args, kind) for kind in jobs.LINE_CHECKS}, args.output, **options)


if __name__ == "__main__":
    run(SparkSession.builder.appName("flockline").getOrCreate()).show(truncate=False)
