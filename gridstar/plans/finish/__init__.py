"""Correlation and regression analysis of finishing position."""
