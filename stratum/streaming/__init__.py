"""Structured Streaming jobs: checkpointed ingest, routed appends, stateful aggregates."""
