"""Query plan patterns that preserve parallelism on large or skewed data."""
