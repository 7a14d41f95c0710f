"""Incremental loads over arriving files: append-only ingest, hourly event-time
counts with watermarks, and a keyed table upserted one file at a time."""
