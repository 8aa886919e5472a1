"""Structured Streaming jobs over transaction files that keep arriving."""
