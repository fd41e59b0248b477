"""Structured Streaming over arriving export files.

Each export file is processed as its own step in export-date order, even
when a micro-batch holds several files, so results do not depend on how
files are grouped into batches.  Lines delivered again are dropped by a
stateful de-duplication on ``line_no`` whose state expires with a watermark
on the export date; every result table is published per batch under a
version named by the batch id, so a batch replayed after a restart finds
its version committed and is applied exactly once.
"""
