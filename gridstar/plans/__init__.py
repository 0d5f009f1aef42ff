"""Racing data jobs, organized by subject area.

Each subpackage contains DataFrame transformations, a ``queries`` module of functions that take a SparkSession and
an input folder, and .sql files with independent reference implementations for the tests.
"""
