"""Reusable DataFrame operators: relational steps, windows, loads, checks, nesting, models."""
