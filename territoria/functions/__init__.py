"""Column expressions: codes, masked numbers, text tags and geometry."""
