"""Monthly points aggregation and forecasting per team."""
