"""Analytical queries on space-weather events."""
