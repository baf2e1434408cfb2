"""Parse raw message bodies into typed tables."""
