"""Structured Streaming jobs: each micro-batch goes through ``foreachBatch`` into idempotent sinks."""
