"""Column expressions for parsing and normalizing the feeds' text formats."""
