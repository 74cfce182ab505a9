"""Incremental jobs with Structured Streaming.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes to a sink that tolerates a restart:

* Row-level results (enrichment, the lookup work list) go to Spark's file
  sink, whose metadata log makes each micro-batch visible exactly once.
* Counts that late rows keep changing (timelines, flood verdicts, totals) are
  written as per-batch partial aggregates: each micro-batch appends the
  counts of its own rows under its batch id (a replayed batch writes a new
  attempt and readers take the newest complete one), and readers add the
  partials up.  No watermark drops a late
  row, and the stream keeps no aggregation state that grows with time.
* Log ingestion keeps each file's header and the lines still waiting for it
  as small per-batch tables, so a file is parsed with its own header even
  when its lines arrive across batches.

Nothing is ever deleted or overwritten: replays and compactions write new
folders beside the old ones.
"""
