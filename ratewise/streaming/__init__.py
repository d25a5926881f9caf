"""Structured Streaming versions of the running aggregates and of feed ingest.

Sources are folders (or globs) of arriving Parquet files read with a declared schema.  Every
query keeps its progress and state in a checkpoint, so a stopped job resumes where it left off
without losing or repeating input.  Keyed aggregates are kept in versioned tables
(see ``ratewise.streaming.upsert``); ingest appends through the exactly-once file sink.
"""
