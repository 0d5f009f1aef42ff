"""Data quality audits for issues the load masks and data it drops."""
