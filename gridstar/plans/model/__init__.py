"""The star schema and the transformations that build it from the two source feeds."""
