"""Column expressions: JSON parsing, geometry, number formats and metrics."""
