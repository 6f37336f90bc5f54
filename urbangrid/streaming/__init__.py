"""Structured Streaming jobs over arriving service requests.

Every job reads the request files as a stream with the declared schema, keeps its
progress in a checkpoint folder, and writes each micro-batch with an idempotent sink
(a batch's output replaces that batch's own folder), so a restart neither loses nor
repeats rows. Static inputs (cell layer, wind series) are joined stream-static.
"""
