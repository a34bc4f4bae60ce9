"""Reusable DataFrame transformations, parameterized by keys, rules and thresholds."""
