"""Structured Streaming jobs that resume from checkpoints and handle replayed batches idempotently."""
