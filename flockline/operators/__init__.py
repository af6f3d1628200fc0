"""DataFrame operators: relational helpers, graph algorithms, recommendations, topics."""
