"""Column expressions for message bodies and timestamps."""
