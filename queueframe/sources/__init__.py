"""Message sources: full table reads, queue scans and streams."""
