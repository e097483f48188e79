"""Synthetic test data and plain-Python reference implementations of the Spark jobs."""
