"""Models trained on historical harvest data."""
