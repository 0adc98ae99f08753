"""Column expressions for dates, string parsing, measures and text normalisation."""
