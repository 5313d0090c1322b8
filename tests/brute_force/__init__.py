"""Slow, pure-Python reference implementations of the formats and jobs, used to verify the Spark implementations."""
