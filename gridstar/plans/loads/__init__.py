"""Batch jobs that load and refresh the warehouse."""
