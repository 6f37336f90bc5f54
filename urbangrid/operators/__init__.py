"""Table-level operators: spatial joins, nearest neighbours, shortest paths, cleaning and summaries."""
