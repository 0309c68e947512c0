"""DataFrame operators: cleaning, ranking, trends, quality checks, browsing and summaries."""
