"""Batch jobs that validate, order, copy and remove messages."""
