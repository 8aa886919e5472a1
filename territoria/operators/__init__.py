"""Reusable table operators: group reductions, reshaping, spatial joins,
graph components and data-quality checks."""
