"""Forecasting and clustering models trained on event data with Spark MLlib."""
