"""Structured Streaming versions of the feed jobs.

Sources are file streams (Parquet or landing CSV files), so Spark's own
checkpoint records which files each micro-batch read; a restarted query
resumes after the last committed batch and never reads a file twice.

Two kinds of state are used:

* Spark's state store, for per-key aggregates that update in place
  (duplicate rows seen, each video's latest row, each channel and video's
  peak). Results are written in update mode to an upsert log.
* Tables in the output folder, for windows that close on the stream's
  ingestion clock (daily channel views, weekly category gain). Each
  micro-batch writes its partial aggregates under its own batch id, so a
  replayed batch overwrites rather than duplicates. A window is written
  when the largest ingestion time seen has passed its allowance, and again
  if rows that landed in time are read later.
"""
