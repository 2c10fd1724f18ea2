"""Structured Streaming jobs: checkpointed state, watermarks and idempotent sinks."""
