"""Correlation, Lasso selection and least squares. Spark aggregates the rows; only per-feature sums are collected."""
