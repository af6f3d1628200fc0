"""flockline: follower-graph and topic analytics for microblog data, as Spark jobs.

The library turns delivered text files (post dumps, follower edge lists, LIBSVM and
dense term-count corpora, reader seed lists) into typed DataFrames, and runs the
analytics on them: PageRank, label-propagation communities, follow suggestions,
LDA topic models and cosine document recommendations. Every operator is a plain
function from DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
