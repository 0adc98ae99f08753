"""Domain-independent DataFrame transformations."""
