"""Readers and writers for source feed files."""
