"""General-purpose, skew-tolerant DataFrame operators. None requires all rows for a key to be in a single task."""
