"""Sinks that write DataFrames and streams to queues and topics."""
