"""Metrics for the team and driver dashboards."""
