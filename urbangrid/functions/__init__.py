"""Column expressions: projections, H3 indexing, polygon predicates, time buckets, text, hashing."""
