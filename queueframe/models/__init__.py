"""Models trained on historical message traffic."""
