"""Motor-racing analytics on Spark: a star schema built from two feeds, with dashboards, regressions and forecasts."""

__version__ = "0.1.0"
