"""Individual load steps exposed as standalone queries, for inspection and ad hoc use."""
