"""Structured Streaming jobs that incrementally update warehouse tables from daily CSV deliveries.

Each run processes all files that have arrived since the previous run, then stops. Checkpoints are stored in the
warehouse. There is no watermark, because late rows must never be dropped. All table writes are idempotent, so
neither a retried batch nor a redelivered file changes the result.
"""
