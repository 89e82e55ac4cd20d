"""Structured Streaming jobs.

Each job has two entry points. `start_*` or `follow_*` starts the query on a `FileFeed` and returns it. `stream_*`
processes all available files in a data folder, stops, and returns the stored result.

Intermediate state is kept in Spark's state store. Late events are always accepted, so there are no watermarks; state
per seller or message is bounded by the time range covered, regardless of row count. Results are upserted into tables
that no stream reads back. Replaying a batch after a restart is a no-op if its revision is already committed.
"""
